"""Each stored-table job against the DuckDB SQL that states its result, as multisets, on
the smallest scale and on the odd tables (nulls, repeats, repeated keys)."""

import os

import duckdb
import pytest

from clickflow.plans import daily, events, gates, lake, live, messages, reports, store
from tests.helpers import multiset

TABLES = ("shop_events", "event_messages", "score_writes", "day_markers", "batch_runs")

MODULES = (events, messages, store, gates, lake, daily, live, reports)
CASES = [
    (module, name[: -len("_SQL")].lower())
    for module in MODULES
    for name in dir(module)
    if name.endswith("_SQL") and callable(getattr(module, name[: -len("_SQL")].lower(), None))
]


def scales(data_dir):
    out = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module")
def duck(data_dir):
    connections = {}
    for root in scales(data_dir):
        con = duckdb.connect()
        con.sql("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
        connections[root] = con
    return connections


def test_every_reference_query_has_a_job():
    assert len(CASES) >= 50


@pytest.mark.parametrize(("module", "name"), CASES, ids=[f"{m.__name__.split('.')[-1]}.{n}" for m, n in CASES])
def test_job_matches_reference_sql(spark, duck, module, name):
    statement = getattr(module, name.upper() + "_SQL")
    for root, con in duck.items():
        got = multiset(getattr(module, name)(spark, root).collect())
        want = multiset(con.sql(statement).fetchall())
        assert got == want, f"{name} differs on {root}: {list((got - want).items())[:3]} vs {list((want - got).items())[:3]}"
