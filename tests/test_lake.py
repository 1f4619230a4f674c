"""The refined table on disk: partitioned writes, pruned reads, compaction."""

import datetime as dt
import os

import pytest

from clickflow.plans.events import refined_events
from clickflow.sinks import files


@pytest.fixture(scope="module")
def refined(spark, data_dir):
    return refined_events(spark, os.path.join(data_dir, "sf0.001")).cache()


def files_under(folder):
    return sorted(
        os.path.join(base, n) for base, _, names in os.walk(folder) for n in names if n.endswith(".parquet")
    )


def test_list_dir_picks_names_by_prefix(spark, scratch):
    folder = f"{scratch}/a{{b}}[c]"
    for name in ("x[1]-a", "x[1]-b", "x1-c"):
        files.touch(spark, f"{folder}/{name}")
    assert sorted(f.name for f in files.list_dir(spark, folder, "x[1]-")) == ["x[1]-a", "x[1]-b"]
    assert len(files.list_dir(spark, folder)) == 3 and files.list_dir(spark, f"{folder}/none", "x") == []
