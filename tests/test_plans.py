"""Physical plan checks: partial top-k before the shuffle, filters at the
scan, no Python on the hot path."""

import os

from pyspark.sql import functions as F

from clickflow.operators import dedup
from clickflow.plans import events, store
from clickflow.schema import ARCHIVE_FIELDS
from clickflow.sources import tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_limits_before_the_shuffle(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for df in (events.top_products(spark, root), events.top_categories(spark, root)):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "WindowGroupLimit" in plan


def test_no_python_in_the_batch_jobs(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    jobs = [events.top_products, events.top_categories, events.backfill_history, store.serving_user_preference]
    for job in jobs:
        plan = plan_of(job(spark, root))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = plan_of(events.product_scores(spark, root))
    assert "brand" not in plan and "price" not in plan


def test_lookup_filter_reaches_the_scan(spark, data_dir):
    plan = plan_of(store.score_lookup(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(key), In(key" in plan or "In(key," in plan


def test_no_task_deduplicates_a_whole_large_file(spark, scratch, monkeypatch):
    # Made-up events in one row group: 2,000 copies of one and 999 others.
    made_up = {c: F.lit("1") for c in ARCHIVE_FIELDS} | {
        "event_time": F.lit("2019-10-01 00:00:00 UTC"),
        "product_id": F.greatest(F.col("id"), F.lit(2000)).cast("string"),
    }
    made_up = [value.alias(c) for c, value in made_up.items()]
    spark.range(1, 3000, numPartitions=1).select(*made_up).write.parquet(f"{scratch}/shop_events.parquet")
    given, deduplicate = [], dedup.deduplicate
    monkeypatch.setattr(tables, "PART_ROWS", 100)
    monkeypatch.setattr(dedup, "deduplicate", lambda df: given.append(df) or deduplicate(df))
    assert events.refined_events(spark, scratch).count() == 1000
    sizes = [r["count"] for r in given[0].groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2999 and max(sizes) < 200
