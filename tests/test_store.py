"""The serving store as a fold of its write log, against a direct
simulation of a key-value store with whole-key expiry."""

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickflow.operators import serving
from clickflow.sinks.changelog import write_changelog

T0 = dt.datetime(2019, 10, 1)
SCHEMA = "write_id bigint, key string, member string, score string, ttl_seconds int, written_at timestamp, batch_id bigint"


def writes_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def simulate(rows, as_of):
    """Apply writes one by one in (written_at, write_id) order."""
    state = {}
    for write_id, key, member, score, ttl, at, _ in sorted(rows, key=lambda r: (r[5], r[0])):
        if at > as_of:
            continue
        members, expiry = state.get(key, ({}, None))
        if expiry is not None and at >= expiry:
            members = {}
        members = dict(members)
        members[member] = (score, at)
        state[key] = (members, at + dt.timedelta(seconds=ttl))
    return {
        (key, member, score, at)
        for key, (members, expiry) in state.items()
        if as_of < expiry
        for member, (score, at) in members.items()
    }


def state_rows(spark, rows, as_of):
    got = serving.store_state(writes_df(spark, rows), as_of).collect()
    return {(r.key, r.member, r.score, r.written_at) for r in got}


def test_ttl_renewal_keeps_whole_key(spark):
    rows = [
        (1, "pref:user:u:today", "a", "1", 86400, T0, 0),
        (2, "pref:user:u:today", "b", "2", 86400, T0 + dt.timedelta(hours=20), 1200),
    ]
    at30 = T0 + dt.timedelta(hours=30)
    assert {(m, s) for _, m, s, _ in state_rows(spark, rows, at30)} == {("a", "1"), ("b", "2")}
    assert state_rows(spark, rows, T0 + dt.timedelta(hours=45)) == set()


def test_lapsed_key_restarts_empty(spark):
    rows = [
        (1, "pref:user:u:today", "a", "1", 86400, T0, 0),
        (2, "pref:user:u:today", "b", "2", 86400, T0 + dt.timedelta(hours=30), 1800),
    ]
    got = state_rows(spark, rows, T0 + dt.timedelta(hours=31))
    assert {(m, s) for _, m, s, _ in got} == {("b", "2")}


@pytest.mark.parametrize("seed", range(4))
def test_matches_simulation(spark, seed):
    rng = random.Random(seed)
    keys = ["pref:user:1:today", "pref:user:2:history", "cat:rank:x:today", "cat:rank:y:yesterday"]
    rows = []
    for write_id in range(300):
        key = rng.choice(keys)
        ttl = 86400 if key.endswith(":today") else 172800
        at = T0 + dt.timedelta(minutes=rng.choice([rng.randrange(0, 6 * 24 * 60), rng.randrange(0, 60)]))
        rows.append((write_id, key, rng.choice("abcd"), str(rng.randrange(-5, 50)), ttl, at, 0))
    # A retry: the same write again, later, with a new id.
    rows.append((1000, *rows[0][1:5], rows[0][5] + dt.timedelta(seconds=30), 0))
    # Two writes in the same microsecond, ordered by id.
    rows.append((1001, keys[0], "e", "7", 86400, T0 + dt.timedelta(days=2), 0))
    rows.append((1002, keys[0], "e", "8", 86400, T0 + dt.timedelta(days=2), 0))
    for hours in (12, 60, 100, 150, 200):
        as_of = T0 + dt.timedelta(hours=hours)
        assert state_rows(spark, rows, as_of) == simulate(rows, as_of)


def test_history_upsert_and_replace(spark):
    day = dt.datetime(2019, 10, 2, 2)
    rows = [
        (1, "pref:user:u:history", "a", "1.0", 172800, day, 20191002),
        (2, "pref:user:u:history", "b", "2.0", 172800, day, 20191002),
        (3, "pref:user:u:history", "a", "5.0", 172800, day + dt.timedelta(days=1), 20191003),
    ]
    upsert = {(r.member, r.score) for r in serving.upsert_history_scores(writes_df(spark, rows)).collect()}
    assert upsert == {("a", "5.0"), ("b", "2.0")}
    replace = {(r.member, r.score) for r in serving.history_replace(writes_df(spark, rows)).collect()}
    assert replace == {("a", "5.0")}


def test_live_upsert_is_order_free_and_replay_safe(spark):
    rows = [
        (1, "cat:rank:x:today", "9", "3", 86400, T0, 0),
        (2, "cat:rank:x:today", "9", "7", 86400, T0 + dt.timedelta(minutes=1), 1),
        (3, "cat:rank:x:today", "10", "4", 86400, T0 + dt.timedelta(minutes=1), 1),
    ]
    replayed = rows + [(4, "cat:rank:x:today", "9", "7", 86400, T0 + dt.timedelta(minutes=2), 1)]
    first = {(r.product_id, r.pop_score) for r in serving.upsert_live_rankings(writes_df(spark, rows)).collect()}
    again = {(r.product_id, r.pop_score) for r in serving.upsert_live_rankings(writes_df(spark, list(reversed(replayed)))).collect()}
    assert first == again == {("9", 7), ("10", 4)}
    log = serving.score_changelog(writes_df(spark, replayed)).collect()
    assert sorted((r.member, r.batch_id, r.score) for r in log) == [("10", 1, "4"), ("9", 0, "3"), ("9", 1, "7")]


def test_serving_answers(spark):
    at = T0 + dt.timedelta(hours=1)
    rows = [
        (1, "pref:user:u:history", "a", "21.799999999999997", 172800, T0, 20191001),
        (2, "pref:user:u:today", "a", "1", 86400, T0, 0),
        (3, "pref:user:u:today", "b", "22", 86400, T0, 0),
        (4, "pref:user:u:history", "c", "-2.1", 172800, T0, 20191001),
        (5, "pref:user:u:today", "d", "22", 86400, T0, 0),
        (6, "cat:rank:tools:pro:today", "9", "5", 86400, T0, 0),
        (7, "cat:rank:tools:pro:today", "10", "5", 86400, T0, 0),
        (8, "cat:rank:tools:pro:yesterday", "11", "50", 172800, T0, 20191001),
    ]
    state = serving.store_state(writes_df(spark, rows), at)
    prefs = sorted(tuple(r) for r in serving.serving_user_preference(state).collect())
    assert prefs == [("u", 1, "a", 22), ("u", 2, "b", 22), ("u", 3, "d", 22)]
    top = sorted(tuple(r) for r in serving.serving_top_products(state).collect())
    assert top == [("tools:pro", 1, "9", 5), ("tools:pro", 2, "10", 5)]
    cats = [tuple(r) for r in serving.serving_categories(state).collect()]
    assert cats == [(1, "tools")]
    lookup = sorted(tuple(r) for r in serving.score_lookup(state, ["u", "nobody"]).collect())
    assert ("u", "history", "c", "-2.1") in lookup and all(r[0] == "u" for r in lookup)
    empty = serving.store_state(writes_df(spark, rows), T0 + dt.timedelta(days=5))
    assert [tuple(r) for r in serving.serving_categories(empty).orderBy("position").collect()] == [
        (1, "electronics"),
        (2, "appliances"),
    ]


def test_serving_records_skip_missing_owner(spark):
    users = spark.createDataFrame([("u", "a", 3), (None, "b", 1)], "user_id string, category_code string, total_score bigint")
    products = spark.createDataFrame([("x", None, 2), ("x", "9", 4)], "category_code string, product_id string, pop_score bigint")
    got = sorted(tuple(r) for r in serving.serving_records(user_scores=users, product_scores=products).collect())
    assert got == [("cat:rank:x:today", "9", 4.0, 86400), ("pref:user:u:today", "a", 3.0, 86400)]


def test_snapshot_upsert_is_idempotent(spark):
    schema = "user_id string, category_code string, total_score bigint"
    current = spark.createDataFrame([("u", "a", 1), ("u", "b", 2)], schema)
    updates = spark.createDataFrame([("u", "a", 5), ("v", "c", 1)], schema)
    once = serving.upsert(current, updates, ["user_id", "category_code"])
    twice = serving.upsert(once, updates, ["user_id", "category_code"])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted(tuple(r) for r in once.collect()) == [("u", "a", 5), ("u", "b", 2), ("v", "c", 1)]


writes_strategy = st.lists(
    st.tuples(
        st.sampled_from(["pref:user:1:today", "cat:rank:x:today", "pref:user:2:history"]),
        st.sampled_from("abc"),
        st.integers(0, 5 * 24 * 60),
        st.sampled_from([86400, 172800]),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=10, deadline=None)
@given(writes_strategy, st.integers(0, 6 * 24))
def test_state_matches_simulation_on_generated_writes(spark, writes, hours):
    rows = [
        (i, key, member, str(i), ttl, T0 + dt.timedelta(minutes=minute), 0)
        for i, (key, member, minute, ttl) in enumerate(writes)
    ]
    as_of = T0 + dt.timedelta(hours=hours)
    assert state_rows(spark, rows, as_of) == simulate(rows, as_of)


def test_changelog_replay_leaves_other_batches(spark, scratch):
    for batch_id, rows in [(1, [("a", 5), ("b", 6)]), (2, [("a", 7)]), (1, [("a", 9)])]:
        write_changelog(spark.createDataFrame(rows, "key string, score int"), f"{scratch}/log", batch_id)
    got = spark.read.parquet(f"{scratch}/log").select("key", "batch_id", "score").collect()
    assert sorted(map(tuple, got)) == [("a", 1, 9), ("a", 2, 7)]
