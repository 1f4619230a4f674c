"""Archive checks, replay sampling and message encoding/decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow import config
from clickflow.functions import decode_value, is_json_object, replay_time, valid_event_time
from clickflow.schema import RAW_FIELDS


def archive_fields(raw: DataFrame) -> DataFrame:
    """The seven event fields selected by name; other columns are dropped,
    whatever order the source has."""
    return raw.select(*[F.col(name).cast("string").alias(name) for name in RAW_FIELDS])


def drop_missing_time(raw: DataFrame) -> DataFrame:
    """Rows whose event time is neither NULL nor empty text."""
    return raw.where(F.col("event_time").isNotNull() & (F.col("event_time") != ""))


def valid_event_times(raw: DataFrame) -> DataFrame:
    """Rows whose event time begins with a real year-month-day
    hour:minute:second in its first 19 characters."""
    return raw.where(valid_event_time("event_time"))


def time_parse_errors(raw: DataFrame) -> DataFrame:
    """Rows whose event time is present but fails the replay's check.

    Together with the rows ``drop_missing_time`` drops and those
    ``valid_event_times`` keeps, this partitions the archive."""
    present = F.col("event_time").isNotNull() & (F.col("event_time") != "")
    return raw.where(present & ~valid_event_time("event_time"))


def sample_hours(valid: DataFrame, before_hour: int = config.SAMPLE_BEFORE_HOUR) -> DataFrame:
    """Rows whose replay time (first 19 characters, no zone shift) falls in
    hours [0, before_hour) of its day."""
    return valid.where(F.hour(replay_time("event_time")) < before_hour)


def ingest_progress(valid: DataFrame, before_hour: int = config.SAMPLE_BEFORE_HOUR) -> DataFrame:
    """Per replay date: rows seen, rows sent by the hour sample, and the
    running total sent over this and all earlier dates.

    The running total is a window over one row per calendar date, so its
    single-task ordering is bounded by the number of dates, not by rows."""
    when = replay_time("event_time")
    daily = valid.groupBy(F.to_date(when).alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows_seen"),
        F.count_if(F.hour(when) < before_hour).alias("rows_sent"),
    )
    running = Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("total_sent", F.sum("rows_sent").over(running).cast("bigint"))


def encode_events(raw: DataFrame) -> DataFrame:
    """One JSON object per row with a string member per column, NULL written
    as empty text, as the replay publishes it."""
    members = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in raw.columns]
    return raw.select(F.to_json(F.struct(*members)).alias("value"))


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The seven raw text fields of each record, plus the ``keep`` columns.
    Records that are not JSON objects stay as rows of NULLs."""
    return messages.select(*keep, decode_value("value").alias("_event")).select(
        *keep, *[F.col("_event").getField(name).alias(name) for name in RAW_FIELDS]
    )


def undecodable_messages(messages: DataFrame) -> DataFrame:
    """Records whose value is not one JSON object in valid UTF-8: cut-off or
    invalid text, empty values, binary, or JSON of another kind."""
    return messages.where(~is_json_object("value")).select("partition", "offset", "timestamp", "value")
