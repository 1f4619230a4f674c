"""Day markers: one empty object per closed date under ``status/``, and
the closed-days table kept beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import config
from clickflow.sinks import files

CLOSED_DAYS_TABLE = "closed_days"
BOUNDS_TABLE = "closing_bounds"


def write_day_markers(closed: DataFrame, root: str) -> list[str]:
    """Record the closed dates in the closed-days table and write their
    marker objects; writing a date again leaves one object. Returns the
    marker keys written. Dates are one row per calendar day, so the driver
    handles at most the span's day count."""
    spark = closed.sparkSession
    dates = closed.select("closed_date").where(F.col("closed_date").isNotNull()).distinct()
    days = sorted(r.closed_date for r in dates.collect())
    if not days:
        return []
    spark.createDataFrame([(d,) for d in days], "closed_date date").write.mode("append").parquet(
        f"{root.rstrip('/')}/{CLOSED_DAYS_TABLE}"
    )
    keys = [config.MARKER_KEY.format(date=d.isoformat()) for d in days]
    for key in keys:
        files.touch(spark, f"{root.rstrip('/')}/{key}")
    return keys


def list_markers(spark: SparkSession, root: str) -> DataFrame:
    """The objects present under ``status/``: key relative to ``root``, size."""
    entries = [e for e in files.list_dir(spark, f"{root.rstrip('/')}/status") if not e.is_dir]
    rows = [(f"status/{e.name}", e.size) for e in entries if not e.name.startswith(".")]
    return spark.createDataFrame(rows, "key string, size bigint")


def read_closed_days(spark: SparkSession, root: str) -> DataFrame:
    """The closed-days table, each date once."""
    return spark.read.parquet(f"{root.rstrip('/')}/{CLOSED_DAYS_TABLE}").distinct()


def read_bounds(spark: SparkSession, root: str) -> DataFrame:
    """The running (first_date, high_water) bounds kept beside the markers;
    no rows before the first write."""
    path = f"{root.rstrip('/')}/{BOUNDS_TABLE}"
    files.mkdirs(spark, path)
    return spark.read.schema("first_date date, high_water timestamp").parquet(path)


def write_bounds(bounds: DataFrame, root: str) -> None:
    """Replace the running bounds with ``bounds`` (one row, already
    materialised by the caller, so the write never reads its own path)."""
    bounds.coalesce(1).write.mode("overwrite").parquet(f"{root.rstrip('/')}/{BOUNDS_TABLE}")
