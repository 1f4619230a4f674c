"""Archive replay onto the event topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow import config
from clickflow.operators import ingest
from clickflow.plans.events import archive
from clickflow.session import work_dir
from clickflow.sinks.topic import publish_events


def replay_messages(raw: DataFrame, before_hour: int = config.SAMPLE_BEFORE_HOUR) -> DataFrame:
    """The messages the replay sends: rows with valid times in hours
    [0, before_hour), each row encoded with all its columns; repeats are
    sent again, nothing is trimmed or deduplicated."""
    return ingest.encode_events(ingest.sample_hours(ingest.valid_event_times(raw), before_hour))


def run_replay(
    raw: DataFrame,
    topic_path: str,
    progress_path: str,
    before_hour: int = config.SAMPLE_BEFORE_HOUR,
    fmt: str = "text",
) -> None:
    """Publish the replay's messages unkeyed to the topic and append its
    per-day progress (rows seen, sent, running total) to the progress log."""
    publish_events(replay_messages(raw, before_hour), fmt=fmt, path=topic_path)
    ingest.ingest_progress(ingest.valid_event_times(raw), before_hour).write.mode("append").parquet(progress_path)


def archive_replay(spark: SparkSession, root: str) -> DataFrame:
    """Replay the archive to an offline topic folder; the messages sent."""
    folder = work_dir(spark, "replay")
    run_replay(archive(spark, root), f"{folder}/topic", f"{folder}/progress")
    return spark.read.text(f"{folder}/topic")
