"""Day closing, the daily gate and day markers."""

import datetime as dt

import pytest

from clickflow.operators import gating
from clickflow.sinks.markers import list_markers, read_closed_days, write_day_markers


def high_water(spark, value):
    return spark.createDataFrame([(value,)], "high_water timestamp")


@pytest.mark.parametrize(
    ("latest", "closed"),
    [
        (dt.datetime(2019, 10, 4, 0, 9, 59), []),
        (dt.datetime(2019, 10, 4, 0, 10, 0), [dt.date(2019, 10, 3)]),
        (None, []),
    ],
)
def test_closed_days(spark, latest, closed):
    got = [r.closed_date for r in gating.closed_days(high_water(spark, latest)).collect()]
    assert got == closed


def test_fill_gaps_closes_every_date(spark):
    events = spark.createDataFrame(
        [(dt.datetime(2019, 10, 1, 5),), (dt.datetime(2019, 10, 4, 0, 5),), (None,)], "event_time timestamp"
    )
    got = sorted(r.closed_date for r in gating.closed_days_fill_gaps(gating.closing_bounds(events)).collect())
    assert got == [dt.date(2019, 10, 1), dt.date(2019, 10, 2)]


def test_ready_days_exact_keys(spark):
    runs = spark.createDataFrame(
        [(1, "2019-10-01", 1), (2, "2019-10-01", 2), (3, "2019-10-02", 1), (4, "2019-10-07", 1), (5, "2019-10-12", 1)],
        "run_id bigint, ds string, try_number int",
    )
    markers = spark.createDataFrame(
        [
            ("status/streaming_done_2019-10-01.done",),
            ("status/streaming_done_2019-10-01.done",),
            ("status/streaming_done_2019-10-7.done",),
            ("status/STREAMING_DONE_2019-10-02.DONE",),
            ("status/streaming_done_2019-10-12.done.tmp",),
        ],
        "key string",
    )
    got = sorted((r.run_date, r.ready) for r in gating.ready_days(runs, markers).collect())
    assert got == [
        (dt.date(2019, 10, 1), True),
        (dt.date(2019, 10, 2), False),
        (dt.date(2019, 10, 7), False),
        (dt.date(2019, 10, 12), False),
    ]


def test_markers_are_idempotent(spark, scratch):
    closed = spark.createDataFrame([(dt.date(2019, 10, 1),), (dt.date(2019, 10, 2),)], "closed_date date")
    write_day_markers(closed, scratch)
    write_day_markers(closed.limit(1), scratch)
    listed = sorted(tuple(r) for r in list_markers(spark, scratch).collect())
    assert listed == [
        ("status/streaming_done_2019-10-01.done", 0),
        ("status/streaming_done_2019-10-02.done", 0),
    ]
    assert sorted(r.closed_date for r in read_closed_days(spark, scratch).collect()) == [
        dt.date(2019, 10, 1),
        dt.date(2019, 10, 2),
    ]


def test_shuffle_partitions_block_restores_the_session(spark):
    from clickflow.session import shuffle_partitions

    before = spark.conf.get("spark.sql.shuffle.partitions")
    with shuffle_partitions(spark, 3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    with shuffle_partitions(spark, None):
        assert spark.conf.get("spark.sql.shuffle.partitions") == before
