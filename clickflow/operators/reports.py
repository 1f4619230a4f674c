"""Reports over enriched events: ranking trends, the purchase funnel and the topic's health."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow import config
from clickflow.operators.ranking import ordered_positions, top_k
from clickflow.session import checkpoint_root


def ranking_trends(events: DataFrame, k: int = config.TOP_PRODUCTS_K) -> DataFrame:
    """Each day's ``k`` leading products per category, with the position each
    held in the category's whole ranking of the day before (NULL if none).

    Events without a time are left out. Ties go to the greater product id as
    text. A category's ranking spans many tasks (``ordered_positions``)."""
    daily = events.where(F.col("event_time").isNotNull()).groupBy(
        F.to_date("event_time").alias("event_date"), "category_code", "product_id"
    ).agg(F.sum("event_weight").cast("bigint").alias("score"))
    order = [F.col("score").desc(), F.col("product_id").desc()]
    ranked = ordered_positions(daily, ["event_date", "category_code"], order, name="rank")
    day_before = ranked.select(
        F.date_add("event_date", 1).alias("event_date"), "category_code", "product_id", F.col("rank").alias("previous_rank")
    )
    leading = ranked.where(F.col("rank") <= k).join(day_before, ["event_date", "category_code", "product_id"], "left")
    return leading.select("event_date", "category_code", "rank", "product_id", "score", "previous_rank")


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Per category, the users who viewed it, those of them who then put
    something from it in the cart, and those of them who then bought from it.

    Each step counts from the user's first time at the step before. Events
    without a time are left out. Users are first folded to one row per
    category, so one busy user's events never meet in one task."""
    checkpoint_root(events.sparkSession)
    timed = events.where(F.col("event_time").isNotNull())
    keys = ["category_code", "user_id"]

    def at(event_type: str) -> Column:
        return F.when(F.col("event_type") == event_type, F.col("event_time"))

    users = timed.groupBy(*keys).agg(
        F.min(at("view")).alias("first_view"), F.max(at("cart")).alias("last_cart"), F.max(at("purchase")).alias("last_purchase")
    ).checkpoint()
    carters = users.where(F.col("last_cart") >= F.col("first_view")).select(*keys, "first_view")
    carts = timed.where(F.col("event_type") == "cart").select(*keys, "event_time").distinct()
    first_carts = carts.join(carters, keys).where(F.col("event_time") >= F.col("first_view")).groupBy(*keys).agg(F.min("event_time").alias("first_cart"))
    return users.join(first_carts, keys, "left").groupBy("category_code").agg(
        F.count(F.when(F.col("first_view").isNotNull(), F.col("user_id"))).alias("viewers"),
        F.count(F.when(F.col("first_cart").isNotNull(), F.col("user_id"))).alias("carters"),
        F.count(F.when(F.col("last_purchase") >= F.col("first_cart"), F.col("user_id"))).alias("buyers"),
    )


def topic_monitoring(records: DataFrame, late_minutes: int = config.CLOSE_GRACE_MINUTES) -> DataFrame:
    """Per arrival date: records, undecodable ones, late ones and the latest
    event time so far.

    ``records`` has ``timestamp`` (arrival), ``event_time`` and ``decodable``.
    A record is late if its event time is more than ``late_minutes`` behind
    the latest one that arrived before it. That running maximum is put
    together from the records of the same minute, the day's earlier minutes
    and the earlier days, so no task orders more than a minute of arrivals or
    one row per minute or day."""
    arrived = records.select(
        F.to_date("timestamp").alias("arrival_date"),
        F.date_trunc("minute", "timestamp").alias("_minute"),
        F.unix_micros("timestamp").alias("_at"),
        "event_time",
        "decodable",
    )
    latest = F.max("event_time")
    minutes = arrived.groupBy("arrival_date", "_minute").agg(latest.alias("event_time"))
    days = minutes.groupBy("arrival_date").agg(latest.alias("event_time"))
    by_day = Window.orderBy("arrival_date")
    so_far = days.select(
        "arrival_date",
        latest.over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("_days"),
        latest.over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("high_water"),
    )
    in_day = Window.partitionBy("arrival_date").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    before = minutes.select("arrival_date", "_minute", latest.over(in_day).alias("_minutes")).join(so_far, "arrival_date")
    in_minute = Window.partitionBy("arrival_date", "_minute").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    placed = arrived.withColumn("_earlier", latest.over(in_minute)).join(before, ["arrival_date", "_minute"])
    limit = F.greatest("_earlier", "_minutes", "_days") - F.make_dt_interval(mins=F.lit(late_minutes))
    return placed.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~F.col("decodable")).alias("undecodable"),
        F.count_if(F.col("event_time") < limit).alias("late"),
        F.max("high_water").alias("high_water"),
    )


def distinct_purchases(events: DataFrame) -> DataFrame:
    """Each purchase once: ``event_date``, ``category_code`` and ``price`` (null where it is no
    plain number) of the enriched ``events`` with their price text.

    Rows equal in user, time and product are one purchase; the least of them by category and price counts."""
    bought = events.where((F.col("event_type") == "purchase") & F.col("event_time").isNotNull())
    once = bought.groupBy("user_id", "event_time", "product_id").agg(F.min(F.struct("category_code", "price")).alias("_kept"))
    price = F.when(F.col("_kept.price").rlike(r"^[0-9]+(\.[0-9]+)?$"), F.col("_kept.price").cast("decimal(30,6)"))
    return once.select("user_id", "product_id", F.to_date("event_time").alias("event_date"), "_kept.category_code", price.alias("price"))


def sales_report(purchases: DataFrame) -> DataFrame:
    """Purchases, those without a price, and revenue per date and category, with totals per date and over all."""
    totals = purchases.rollup("event_date", "category_code").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_if(F.col("price").isNull()).alias("unpriced"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("double").alias("revenue"),
    )
    return totals.where(F.col("purchases") > 0)


def product_recommendations(categories: DataFrame, products: DataFrame, bought: DataFrame, k: int = config.TOP_PRODUCTS_K) -> DataFrame:
    """For each user and favourite category, the ``k`` leading products that the user hasn't bought.

    ``categories`` has user_id, category_rank and category_code; ``products`` category_code,
    product_id and score; ``bought`` user_id and product_id. With b products of a category
    bought, the first k + b positions hold the answer, so no user meets a whole ranking."""
    order = [F.desc("score"), F.desc("product_id")]
    placed = ordered_positions(products.select("category_code", "product_id", "score"), ["category_code"], order)
    owned = bought.distinct().join(placed.select("category_code", "product_id"), "product_id")
    counts = owned.groupBy("user_id", "category_code").agg(F.count(F.lit(1)).alias("_owned"))
    wanted = categories.join(counts, ["user_id", "category_code"], "left").select(
        "user_id", "category_rank", "category_code", F.explode(F.sequence(F.lit(1), (k + F.coalesce("_owned", F.lit(0))).cast("int"))).alias("position")
    )
    offered = wanted.join(placed, ["category_code", "position"]).join(owned, ["user_id", "category_code", "product_id"], "left_anti")
    ranked = top_k(offered, ["user_id", "category_rank"], [F.col("position")], k, "product_rank")
    return ranked.select("user_id", "category_rank", "product_rank", "category_code", "product_id", "score")
