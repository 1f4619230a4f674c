"""The gated daily job over a written refined table, and the catch-up."""

import datetime as dt
import os

from pyspark.sql import functions as F
from clickflow.plans import daily
from clickflow.plans.daily import run_scheduled_backfill
from clickflow.plans.events import refined_events
from clickflow.sinks.export import ScoreStore

RUN = dt.date(2019, 11, 29)


def markers(spark, *keys):
    return spark.createDataFrame([(k,) for k in keys], "key string")


def parquet_files(folder):
    return [n for _, _, names in os.walk(folder) for n in names if n.endswith(".parquet")]


def test_catch_up_computes_the_events_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def count(user):
        read.add(1)
        return user

    day = spark.range(5).select(F.udf(count)(F.col("id").cast("string")).alias("user_id"), F.lit("p").alias("product_id"))
    parts = {"year": F.lit(2019), "month": F.lit(10), "day": F.lit(2), "category_code": F.lit("c"), "event_weight": F.lit(1)}
    runs = spark.createDataFrame([("2019-10-03",)], "ds string")
    markers = spark.createDataFrame([("status/streaming_done_2019-10-03.done",)], "key string")
    found = run_scheduled_backfill(day.withColumns(parts), runs, markers, ScoreStore(f"{scratch}/store"))
    assert found.count() == 5 and read.value == 5
