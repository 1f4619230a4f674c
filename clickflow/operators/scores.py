"""Running preference and popularity scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def user_category_scores(events: DataFrame) -> DataFrame:
    """Per (user, root category): summed weight and latest event time."""
    return events.groupBy("user_id", "category_code").agg(
        F.sum("event_weight").cast("bigint").alias("total_score"),
        F.max("event_time").alias("event_time"),
    )


def product_scores(events: DataFrame) -> DataFrame:
    """Per (root category, product): summed weight and latest event time."""
    return events.groupBy("category_code", "product_id").agg(
        F.sum("event_weight").cast("bigint").alias("pop_score"),
        F.max("event_time").alias("event_time"),
    )
