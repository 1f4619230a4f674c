"""Streaming jobs over a file source, one file per micro-batch: dedup with a
lagging watermark, update-mode totals, restart from a checkpoint, replay."""

import datetime as dt
import os
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clickflow.operators import serving
from clickflow.plans import live
from clickflow.schema import REFINED_SCHEMA
from clickflow.sinks.changelog import fold_changelog
from clickflow.sinks.export import ScoreStore
from clickflow.streaming.engine import run_until_any_stops
from clickflow.streaming.live_scores import PREFERENCE, carry_totals, live_score_updates, start_live_scores
from tests.helpers import multiset

DAY = dt.datetime(2019, 10, 3, tzinfo=dt.timezone.utc)


def at(hh, mm):
    return DAY + dt.timedelta(hours=hh, minutes=mm)


BATCHES = [
    [("a", at(1, 0), 1), ("a", at(1, 0), 1)],
    [("b", at(2, 0), 1), ("d", at(1, 50), 1)],
    [("c", at(2, 1), 1), ("e", at(0, 55), 1)],
    [("a", at(0, 30), 5), ("f", at(1, 52), 1), ("n", None, 1)],
]


def write_batch(folder, index, rows):
    os.makedirs(folder, exist_ok=True)
    n = len(rows)
    table = pa.table(
        {
            "event_time": pa.array([t for _, t, _ in rows], pa.timestamp("us", tz="UTC")),
            "event_type": ["view"] * n,
            "product_id": ["p"] * n,
            "category_id": ["1"] * n,
            "category_code": ["electronics"] * n,
            "user_id": [k for k, _, _ in rows],
            "user_session": ["s"] * n,
            "event_weight": pa.array([v for _, _, v in rows], pa.int32()),
            "year": pa.array([t.year if t else None for _, t, _ in rows], pa.int32()),
            "month": pa.array([t.month if t else None for _, t, _ in rows], pa.int32()),
            "day": pa.array([t.day if t else None for _, t, _ in rows], pa.int32()),
        }
    )
    path = os.path.join(folder, f"batch-{index}.parquet")
    pq.write_table(table, path)
    stamp = 1_600_000_000 + 10 * index
    os.utime(path, (stamp, stamp))


def source(spark, folder):
    return spark.readStream.schema(REFINED_SCHEMA).option("maxFilesPerTrigger", "1").parquet(folder)


def run_totals(spark, folder, changelog, checkpoint):
    updates = live_score_updates(source(spark, folder), PREFERENCE)
    query = start_live_scores(updates, PREFERENCE, changelog, checkpoint, {"availableNow": True})
    query.awaitTermination()
    folded = fold_changelog(spark.read.parquet(changelog), ["user_id", "category_code"], ["total_score"])
    return {r.user_id: r.total_score for r in folded.collect()}


def as_naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t else None


EXPECTED_REFINED = sorted(
    [("a", at(1, 0)), ("b", at(2, 0)), ("d", at(1, 50)), ("c", at(2, 1)), ("e", at(0, 55)), ("f", at(1, 52)), ("n", None)],
    key=lambda r: (r[0], r[1] or DAY),
)
EXPECTED_TOTALS = {"a": 7, "b": 1, "c": 1, "d": 1, "e": 1, "f": 1, "n": 1}


def test_live_totals_count_late_rows(spark, scratch):
    folder = f"{scratch}/in"
    for i, rows in enumerate(BATCHES):
        write_batch(folder, i, rows)
    assert run_totals(spark, folder, f"{scratch}/log", f"{scratch}/ck") == EXPECTED_TOTALS


@pytest.mark.parametrize("split", [[1, 1, 1, 1], [2, 2], [4]])
def test_totals_do_not_depend_on_the_split(spark, scratch, split):
    rows = [r for batch in BATCHES for r in batch]
    folder, start = f"{scratch}/in", 0
    for i, size in enumerate(split):
        chunk = [r for batch in BATCHES[start : start + size] for r in batch]
        write_batch(folder, i, chunk)
        start += size
    totals = run_totals(spark, folder, f"{scratch}/log", f"{scratch}/ck")
    expected = {}
    for k, _, v in rows:
        expected[k] = expected.get(k, 0) + v
    assert totals == expected


def test_fill_gaps_closes_every_date_across_batches(spark, scratch):
    from clickflow.sinks.markers import list_markers
    from clickflow.streaming.live_scores import RANKING

    folder = f"{scratch}/in"
    days = [dt.datetime(2019, 10, d, 5, tzinfo=dt.timezone.utc) for d in (1, 2)] + [
        dt.datetime(2019, 10, 5, 0, 20, tzinfo=dt.timezone.utc)
    ]
    for i, t in enumerate(days):
        write_batch(folder, i, [("u", t, 1)])
    updates = live_score_updates(source(spark, folder), RANKING)
    query = start_live_scores(
        updates, RANKING, f"{scratch}/log", f"{scratch}/ck", {"availableNow": True}, markers_root=scratch, fill_gaps=True
    )
    query.awaitTermination()
    keys = sorted(r.key for r in list_markers(spark, scratch).collect())
    assert keys == [f"status/streaming_done_2019-10-0{d}.done" for d in (1, 2, 3, 4)]


def test_live_totals_answer_from_the_store(spark, scratch):
    folder = f"{scratch}/in"
    for i, rows in enumerate(BATCHES):
        write_batch(folder, i, rows)
    store = ScoreStore(f"{scratch}/store")
    updates = live_score_updates(source(spark, folder), PREFERENCE)
    query = start_live_scores(updates, PREFERENCE, f"{scratch}/log", f"{scratch}/ck", {"availableNow": True}, store=store)
    query.awaitTermination()
    assert {r.ttl_seconds for r in store.read(spark).collect()} == {86400}
    state = serving.store_state(store.read(spark), dt.datetime.now(dt.timezone.utc))
    answers = serving.serving_user_preference(state).collect()
    assert {r.user_id: r.score for r in answers} == EXPECTED_TOTALS


def test_one_failed_query_stops_the_others(spark, scratch):
    folder = f"{scratch}/in"
    write_batch(folder, 0, BATCHES[0])

    def fail(batch, batch_id):
        raise ValueError("made to fail")

    def start(name, step):
        writer = source(spark, folder).writeStream.foreachBatch(step).option("checkpointLocation", f"{scratch}/{name}")
        return writer.trigger(processingTime="1 second").start()

    healthy = start("healthy", lambda batch, batch_id: None)
    with pytest.raises(StreamingQueryException):
        run_until_any_stops([healthy, start("failing", fail)])
    assert not healthy.isActive


def test_topic_table_may_be_a_folder_of_files(spark, data_dir, scratch):
    records = spark.read.parquet(f"{data_dir}/sf0.001/event_messages.parquet")
    records.repartition(3).write.parquet(f"{scratch}/event_messages.parquet")
    one, several = live.stream_user_scores(spark, f"{data_dir}/sf0.001"), live.stream_user_scores(spark, scratch)
    totals = ["user_id", "category_code", "total_score"]
    want = multiset(one.select(*totals).collect())
    assert want and multiset(several.select(*totals).collect()) == want


@pytest.mark.parametrize("job", ["stream_user_scores", "stream_product_scores", "stream_refine", "live_engine", "live_scores_daily", "live_scores_dedup"])
def test_small_topic_files_share_a_micro_batch(spark, scratch, job):
    value = b'{"event_time": "2019-10-03 01:00:00 UTC", "event_type": "view", "product_id": "1", "user_id": "2"}'
    records = spark.range(6).select(F.lit(value).alias("value"), F.col("id").alias("offset"))
    records.repartition(6, "offset").write.option("maxRecordsPerFile", 1).parquet(f"{scratch}/event_messages.parquet")
    written = getattr(live, job)(spark, scratch).inputFiles()
    assert {int(n) for path in written for n in re.findall(r"batch_id=(\d+)|-(\d{12})-", path) for n in n if n} == {0}


def test_new_job_goes_on_from_old_totals(spark, scratch):
    folder, changelog = f"{scratch}/in", f"{scratch}/log"
    for i, rows in enumerate(BATCHES[:3]):
        write_batch(folder, i, rows)
    run_totals(spark, folder, changelog, f"{scratch}/old")
    write_batch(f"{scratch}/new-in", 0, BATCHES[3])
    carried = carry_totals(spark, f"{scratch}/old", PREFERENCE, f"{scratch}/carried")
    updates = live_score_updates(source(spark, f"{scratch}/new-in"), PREFERENCE, carried=carried)
    query = start_live_scores(updates, PREFERENCE, changelog, f"{scratch}/new", {"availableNow": True}, state_partitions=3)
    query.awaitTermination()
    folded = fold_changelog(spark.read.parquet(changelog), ["user_id", "category_code"], ["total_score", "first_event_time"]).collect()
    assert {r.user_id: r.total_score for r in folded} == EXPECTED_TOTALS
    assert {r.user_id: r.first_event_time for r in folded}["a"] == as_naive(at(0, 30))
