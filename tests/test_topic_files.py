"""File stand-ins for the topic: text lines and Parquet record files
(all messages made up for the test)."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clickflow.operators.ingest import decode_messages
from clickflow.plans.live import decode_text_topic, late_drop_audit, topic_stream


def message(t, user, product="1", kind="view"):
    return json.dumps(
        {"event_time": t, "event_type": kind, "product_id": product, "category_id": "7",
         "category_code": "electronics.phone", "user_id": user, "user_session": "s"}
    )


def write_text(folder, index, lines):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"part-{index}.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    stamp = 1_600_000_000 + 10 * index
    os.utime(path, (stamp, stamp))


def test_text_topic_restart_reads_no_file_twice(spark, scratch):
    topic = f"{scratch}/topic"
    write_text(topic, 0, [message("2019-10-01 00:00:01 UTC", "u1"), "{cut", ""])
    first = decode_text_topic(spark, topic, scratch, max_files_per_trigger=1)
    assert first.count() == 3
    write_text(topic, 1, [message("2019-10-01 00:00:02 UTC", "u2")])
    again = decode_text_topic(spark, topic, scratch, max_files_per_trigger=1)
    users = sorted((r.user_id or "-") for r in again.collect())
    assert users == ["-", "-", "u1", "u2"]


def write_records(folder, index, values):
    os.makedirs(folder, exist_ok=True)
    n = len(values)
    table = pa.table(
        {
            "key": pa.array([None] * n, pa.binary()),
            "value": pa.array([v.encode("utf-8") for v in values], pa.binary()),
            "topic": ["user_clickstream"] * n,
            "partition": pa.array([0] * n, pa.int32()),
            "offset": pa.array([index * 100 + i for i in range(n)], pa.int64()),
            "timestamp": pa.array([dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)] * n, pa.timestamp("us", tz="UTC")),
            "timestampType": pa.array([0] * n, pa.int32()),
        }
    )
    path = os.path.join(folder, f"part-{index}.parquet")
    pq.write_table(table, path)
    stamp = 1_600_000_000 + 10 * index
    os.utime(path, (stamp, stamp))


def test_late_drop_audit_finds_the_late_record(spark, scratch):
    topic = f"{scratch}/topic"
    write_records(topic, 0, [message("2019-10-01 05:00:00 UTC", "u1")])
    write_records(topic, 1, [message("2019-10-01 06:00:00 UTC", "u2")])
    write_records(topic, 2, [message("2019-10-01 01:00:00 UTC", "late"), message("2019-10-01 06:30:00 UTC", "u3")])
    write_records(topic, 3, [message("2019-10-01 07:00:00 UTC", "u4")])
    late = late_drop_audit(spark, topic, scratch).collect()
    assert [(r.user_id, r.offset) for r in late] == [("late", 200)]


def test_records_of_one_file_are_decoded_in_several_tasks(spark, scratch):
    write_records(f"{scratch}/event_messages.parquet", 0, [message("2019-10-01 05:00:00 UTC", f"u{i}") for i in range(99)])
    tasks = decode_messages(topic_stream(spark, scratch)).select("user_id", F.spark_partition_id().alias("task"))
    query = tasks.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start(f"{scratch}/tasks")
    query.awaitTermination()
    rows = spark.read.parquet(f"{scratch}/tasks").collect()
    assert sorted(r.user_id for r in rows) == sorted(f"u{i}" for i in range(99))
    assert len({r.task for r in rows}) > 1
