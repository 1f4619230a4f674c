"""The daily job's gate over requested runs and day markers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import gating
from clickflow.session import use_utc
from clickflow.sources.tables import read_table


def ready_days(spark: SparkSession, root: str) -> DataFrame:
    """Per requested run date: whether its day marker exists."""
    use_utc(spark)
    return gating.ready_days(read_table(spark, root, "batch_runs"), read_table(spark, root, "day_markers"))


READY_DAYS_SQL = """
SELECT try_strptime(ds, '%Y-%m-%d')::DATE AS run_date,
       EXISTS (SELECT 1 FROM day_markers m WHERE m.key = 'status/streaming_done_' || r.ds || '.done') AS ready
FROM (SELECT DISTINCT ds FROM batch_runs) r"""
