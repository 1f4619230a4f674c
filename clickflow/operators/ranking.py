"""Blending, ranking and the list shapes the serving answers use."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.session import checkpoint_root

from clickflow import config
from clickflow.operators.history import _decayed_tenths, trailing_days


def with_rank(df: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Positions 1..n within each partition by ``order``; ties get distinct
    positions."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*partition).orderBy(*order)))


def ordered_positions(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    name: str = "position",
    parts: int | None = None,
) -> DataFrame:
    """Positions 1..n within each ``partition`` group by ``order`` (which
    must order rows totally), without moving a whole group into one task.

    Rows are range-partitioned over (group, order), so a large group spans
    several tasks; each task numbers its rows in sorted order, and a small
    table of per-(group, task) counts supplies how many rows of the group
    earlier tasks hold. That table has at most one row per task plus one
    per group."""
    keys = [F.col(c) for c in partition]
    # Without an explicit count, adaptive execution may merge neighbouring
    # ranges, which keeps them contiguous and sorted.
    ranged = (df.repartitionByRange(parts, *keys, *order) if parts else df.repartitionByRange(*keys, *order))
    ranged = ranged.sortWithinPartitions(*keys, *order)
    tagged = ranged.withColumn("_task", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
    # Both uses below must see the same ranges, and Spark may sample others when it plans them apart.
    checkpoint_root(df.sparkSession)
    tagged = tagged.checkpoint()
    spans = tagged.groupBy(*partition, "_task").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*partition).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        *[F.col(c).alias(f"_g_{c}") for c in partition],
        F.col("_task").alias("_g_task"),
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )
    cond = F.col("_task") == F.col("_g_task")
    for c in partition:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    joined = tagged.join(spans, cond)
    position = (F.col("_row") - F.col("_first") + F.col("_before") + F.lit(1)).cast("int")
    return joined.select(*df.columns, position.alias(name))


def top_k(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each partition by ``order``.

    A filter on ``row_number`` lets Spark plan a partial group limit before
    the shuffle, so each task sends at most ``k`` rows per partition key and
    a hot key never piles up in one task."""
    return with_rank(df, partition, order, name).where(F.col(name) <= k)


def blend_scores(history: DataFrame, live: DataFrame) -> DataFrame:
    """Per (user, category): history ``final_score`` truncated toward zero
    plus live ``total_score``, a missing side counting 0."""
    parts = history.select(
        "user_id", "category_code", F.col("final_score").cast("bigint").alias("_part")
    ).unionByName(live.select("user_id", "category_code", F.col("total_score").cast("bigint").alias("_part")))
    return parts.groupBy("user_id", "category_code").agg(F.sum("_part").cast("bigint").alias("score"))


def blend_preferences(
    live_events: DataFrame,
    refined: DataFrame,
    run_date: dt.date,
    tenths: Mapping[int, int] = config.DECAY_TENTHS,
) -> DataFrame:
    """Blended preference per (user, category) in a single aggregation.

    Live rows carry their weight and refined rows of D-1 .. D-3 their decayed
    tenths; one group-by over the union sums both, then
    ``score = trunc(history) + live``. This equals ``blend_scores`` over
    ``decayed_preferences`` and ``user_category_scores`` without shuffling
    either score table on its own."""
    window_days = max(tenths) if tenths else 0
    live = live_events.select(
        "user_id",
        "category_code",
        F.col("event_weight").cast("bigint").alias("_live"),
        F.lit(None).cast("bigint").alias("_tenths"),
    )
    history = trailing_days(refined, run_date, window_days).select(
        "user_id",
        "category_code",
        F.lit(None).cast("bigint").alias("_live"),
        _decayed_tenths(F.lit(run_date), tenths).cast("bigint").alias("_tenths"),
    )
    sums = live.unionByName(history).groupBy("user_id", "category_code").agg(
        F.sum("_live").alias("_live"), F.sum("_tenths").alias("_tenths")
    )
    history_whole = F.expr("_tenths div 10")
    return sums.select(
        "user_id",
        "category_code",
        (F.coalesce(history_whole, F.lit(0)) + F.coalesce(F.col("_live"), F.lit(0))).cast("bigint").alias("score"),
    )


def add_maps(left: Column, right: Column) -> Column:
    """Per-key sum of two category -> score maps, a missing side counting 0:
    the blend on the map view of preferences."""
    return F.map_zip_with(left, right, lambda _, a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def top_categories(blended: DataFrame, k: int = config.TOP_CATEGORIES_K) -> DataFrame:
    """Each user's ``k`` highest scores, ties by category ascending (bytes)."""
    ranked = top_k(blended, ["user_id"], [F.col("score").desc(), F.col("category_code").asc()], k)
    return ranked.select("user_id", "rank", "category_code", "score")


def top_products(products: DataFrame, k: int = config.TOP_PRODUCTS_K) -> DataFrame:
    """Each category's ``k`` highest live scores, ties by product id
    descending as text ('9' before '10')."""
    ranked = top_k(products, ["category_code"], [F.col("pop_score").desc(), F.col("product_id").desc()], k)
    return ranked.select("category_code", "rank", "product_id", F.col("pop_score").alias("score"))


def product_rank_positions(products: DataFrame) -> DataFrame:
    """Every product's position in its category's live ranking, no limit.
    A category with a large share of all products still spreads over many
    tasks (``ordered_positions``)."""
    ranked = ordered_positions(
        products.select("category_code", "product_id", "pop_score"),
        ["category_code"],
        [F.col("pop_score").desc(), F.col("product_id").desc()],
    )
    return ranked.select("category_code", "product_id", "pop_score", "position")


def active_categories(products: DataFrame) -> DataFrame:
    """Distinct root categories that have a live ranking, kept as they are."""
    return products.select("category_code").distinct()


def list_categories(
    categories: DataFrame, fallback: Sequence[str] = config.FALLBACK_CATEGORIES, column: str = "category_code"
) -> DataFrame:
    """Categories in ascending byte order with positions 1..n, or the fixed
    fallback list when there are none.

    The input is the distinct category vocabulary (one row per category, not
    per event), so a single ordered window numbers it; ``ordered_positions``
    spreads the numbering when a vocabulary is too large for one task. The
    fallback is joined in on a constant key against a one-row probe, so no
    count leaves the cluster."""
    spark = categories.sparkSession
    numbered = categories.select(
        F.row_number().over(Window.orderBy(F.col(column).asc())).alias("position"), F.col(column).alias("category_code")
    )
    probe = categories.select(F.lit(1).alias("_k")).limit(1)
    defaults = spark.createDataFrame(
        [(i + 1, name) for i, name in enumerate(fallback)], "position int, category_code string"
    ).withColumn("_k", F.lit(1))
    missing = defaults.join(probe, "_k", "left_anti").drop("_k")
    return numbered.unionByName(missing)


def preference_shares(top: DataFrame) -> DataFrame:
    """Each ranked score's share of its user's positive scores; NULL for a
    zero or negative score. The window spans at most k rows per user."""
    positive = F.sum(F.when(F.col("score") > 0, F.col("score"))).over(Window.partitionBy("user_id"))
    share = F.when(F.col("score") > 0, F.col("score") / positive)
    return top.select("user_id", "rank", "category_code", "score", share.cast("double").alias("share"))


def preference_maps(user_scores: DataFrame) -> DataFrame:
    """One map per user from root category to live score."""
    return user_scores.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("category_code", "total_score"))).alias("scores")
    )


def ranking_arrays(products: DataFrame) -> DataFrame:
    """One array per category of all (product_id, score), ordered by score
    descending, then product id descending as text."""
    entries = F.sort_array(F.collect_list(F.struct(F.col("pop_score"), F.col("product_id"))), asc=False)
    ordered = F.transform(
        entries, lambda e: F.struct(e.getField("product_id").alias("product_id"), e.getField("pop_score").alias("score"))
    )
    return products.groupBy("category_code").agg(ordered.alias("products"))
