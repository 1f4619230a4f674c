"""The refined table on disk: write partitioned by date, read back a range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clickflow import config
from clickflow.plans import sql
from clickflow.plans.events import refined_events
from clickflow.session import work_dir
from clickflow.sinks.refined import compact_day, write_refined
from clickflow.sources.refined import read_refined


def refined_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the refined rows partitioned by (year, month, day), then read
    November back through a partition filter, which lists and reads only
    that month's day folders."""
    table = f"{work_dir(spark, 'refined-table')}/refined"
    write_refined(refined_events(spark, root), table)
    return read_refined(spark, table, config.REFINED_READ_FIRST, config.REFINED_READ_LAST)


REFINED_ROUND_TRIP_SQL = (
    f"{sql.REFINED} SELECT * FROM refined "
    "WHERE make_date(year, month, day) BETWEEN DATE '2019-11-01' AND DATE '2019-11-30'"
)


def compact_and_read(spark: SparkSession, table: str, day: dt.date) -> DataFrame:
    """Compact one day folder of a refined table, then read that day back
    through a partition filter."""
    compact_day(spark, table, day)
    return read_refined(spark, table, day, day)
