"""Day closing and the daily job's gate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow import config


def marker_key(date: Column) -> Column:
    """'status/streaming_done_{yyyy-MM-dd}.done' of a date."""
    return F.concat(F.lit(config.MARKER_PREFIX), F.date_format(date, "yyyy-MM-dd"), F.lit(config.MARKER_SUFFIX))


def high_water_mark(events: DataFrame) -> DataFrame:
    """One row: the latest event time, NULL when no row has one."""
    return events.agg(F.max("event_time").alias("high_water"))


def closed_days(high_water: DataFrame, grace_minutes: int = config.CLOSE_GRACE_MINUTES) -> DataFrame:
    """The day before M closes once M is ``grace_minutes`` into its own day;
    otherwise, or when M is NULL, nothing closes. Earlier days are not
    filled in."""
    m = F.col("high_water")
    grace = F.make_dt_interval(mins=F.lit(grace_minutes))
    closed = high_water.where(m.isNotNull() & (F.to_date(m - grace) == F.to_date(m)))
    day = F.date_sub(F.to_date(m), 1)
    return closed.select(day.alias("closed_date"), marker_key(day).alias("marker_key"))


def closing_bounds(events: DataFrame, first_col: str = "event_time") -> DataFrame:
    """One row: the earliest event date (of ``first_col``) and the latest
    event time."""
    return events.agg(
        F.min(F.to_date(first_col)).alias("first_date"), F.max("event_time").alias("high_water")
    )


def closed_days_fill_gaps(bounds: DataFrame, grace_minutes: int = config.CLOSE_GRACE_MINUTES) -> DataFrame:
    """Every date from the earliest event date through the date of
    (M - grace) minus one day, so no date is skipped. Rows hold at most one
    date per calendar day of the span."""
    grace = F.make_dt_interval(mins=F.lit(grace_minutes))
    last = F.date_sub(F.to_date(F.col("high_water") - grace), 1)
    ranged = bounds.where(F.col("high_water").isNotNull() & (F.col("first_date") <= last))
    days = ranged.select(F.explode(F.sequence(F.col("first_date"), last)).alias("closed_date"))
    return days.select("closed_date", marker_key(F.col("closed_date")).alias("marker_key"))


def ready_days(runs: DataFrame, markers: DataFrame) -> DataFrame:
    """Per distinct requested ds: whether its day marker exists (exact,
    case-sensitive whole-key match; repeats harmless)."""
    requested = runs.select("ds").distinct().withColumn(
        "_key", F.concat(F.lit(config.MARKER_PREFIX), F.col("ds"), F.lit(config.MARKER_SUFFIX))
    )
    present = markers.select(F.col("key").alias("_key")).distinct().withColumn("_ready", F.lit(True))
    joined = requested.join(present, "_key", "left")
    return joined.select(
        F.try_to_date(F.col("ds"), "yyyy-MM-dd").alias("run_date"), F.coalesce(F.col("_ready"), F.lit(False)).alias("ready")
    )


def day_completeness(records: DataFrame, grace_minutes: int = config.CLOSE_GRACE_MINUTES) -> DataFrame:
    """Per event date: when every topic partition had passed it, and the records that came later still.

    ``records`` has ``partition``, ``timestamp`` (arrival) and ``event_time``. A
    partition passes a date with its first record from ``grace_minutes`` into the
    next one on, so a partition that runs ahead closes no date that others still
    fill. Ordering happens among one row per partition and date, not among records."""
    partitions = [r["partition"] for r in records.select("partition").distinct().collect()]  # as many as the topic has
    dated = records.where(F.col("event_time").isNotNull()).withColumn("event_date", F.to_date("event_time"))
    passed = F.date_sub(F.to_date(F.col("event_time") - F.make_dt_interval(mins=F.lit(grace_minutes))), 1)
    firsts = dated.groupBy("partition", passed.alias("event_date")).agg(F.min("timestamp").alias("_at")).withColumn("_asked", F.lit(False))
    asked = dated.select("event_date").distinct().withColumn("partition", F.explode(F.array(*map(F.lit, partitions or [0]))))
    asked = asked.select("partition", "event_date", F.lit(None).cast("timestamp").alias("_at"), F.lit(True).alias("_asked"))
    this_or_later = Window.partitionBy("partition").orderBy(F.desc("event_date")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    by_partition = firsts.unionByName(asked).withColumn("_at", F.min("_at").over(this_or_later)).where("_asked")
    everywhere = F.when(F.count("_at") == len(partitions), F.max("_at"))
    closed = by_partition.groupBy("event_date").agg(everywhere.alias("closed_at"))
    late = F.count_if(F.col("timestamp") > F.col("closed_at")).alias("missed")
    return dated.join(closed, "event_date").groupBy("event_date", "closed_at").agg(F.count(F.lit(1)).alias("records"), late)
