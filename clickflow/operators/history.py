"""Daily history: trailing days, decay by age, yesterday's ranking, backfill."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow import config
from clickflow.functions import decay_tenths


def event_date() -> Column:
    """Calendar date of a refined row from its partition columns, so date
    filters prune partitions of the refined table."""
    return F.make_date("year", "month", "day")


def trailing_days(refined: DataFrame, run_date: dt.date, days: int = 3) -> DataFrame:
    """Rows dated D-days .. D-1 for run date D; day D itself is not read."""
    first = run_date - dt.timedelta(days=days)
    last = run_date - dt.timedelta(days=1)
    return refined.where(event_date().between(F.lit(first), F.lit(last)))


def yesterday_events(refined: DataFrame, run_date: dt.date) -> DataFrame:
    """Rows dated D-1."""
    return trailing_days(refined, run_date, days=1)


def _decayed_tenths(run_date: Column, tenths: Mapping[int, int]) -> Column:
    return F.col("event_weight") * decay_tenths(F.datediff(run_date, event_date()), tenths)


def decay_scores(
    refined: DataFrame, run_date: dt.date, tenths: Mapping[int, int] = config.DECAY_TENTHS
) -> DataFrame:
    """Each refined row with its age in days before D and its decayed weight:
    weight x 1.0, 0.7, 0.4 at ages 1, 2, 3, else 0.0, computed from exact
    tenths."""
    age = F.datediff(F.lit(run_date), event_date())
    return refined.select(
        "user_id",
        "event_time",
        "product_id",
        "event_type",
        "category_code",
        "event_weight",
        age.alias("age"),
        (_decayed_tenths(F.lit(run_date), tenths) / F.lit(10.0)).alias("decay_score"),
    )


def decayed_preferences(
    refined: DataFrame, run_date: dt.date, tenths: Mapping[int, int] = config.DECAY_TENTHS
) -> DataFrame:
    """Per (user, root category): decayed weight of D-1 .. D-3, summed exactly
    in integer tenths and returned as a double (ten views at age 3 give 4.0)."""
    window_days = max(tenths) if tenths else 0
    recent = trailing_days(refined, run_date, window_days)
    sums = recent.groupBy("user_id", "category_code").agg(
        F.sum(_decayed_tenths(F.lit(run_date), tenths)).alias("score_tenths")
    )
    return sums.select("user_id", "category_code", (F.col("score_tenths") / F.lit(10.0)).alias("final_score"))


def daily_product_scores(refined: DataFrame, run_date: dt.date) -> DataFrame:
    """Per (root category, product): plain summed weight of day D-1."""
    return (
        yesterday_events(refined, run_date)
        .groupBy("category_code", "product_id")
        .agg(F.sum("event_weight").cast("bigint").alias("daily_score"))
    )


def batch_counts(preferences: DataFrame, products: DataFrame) -> DataFrame:
    """Row counts of the daily job's two results, in one pass over both."""
    tagged = preferences.select(F.lit(True).alias("_pref")).unionByName(products.select(F.lit(False).alias("_pref")))
    return tagged.agg(
        F.count_if(F.col("_pref")).alias("preference_rows"),
        F.count_if(~F.col("_pref")).alias("product_rows"),
    )


def backfill_history(
    refined: DataFrame,
    first_run: dt.date | None,
    last_run: dt.date | None,
    tenths: Mapping[int, int] = config.DECAY_TENTHS,
) -> DataFrame:
    """Decayed preferences for every run date in [first_run, last_run] in one
    job: each refined row is fanned out to the run dates that see it (date +
    age), then one aggregation by (run_date, user, category) sums exact tenths.
    Each date's rows equal ``decayed_preferences`` for that date alone. A
    bound of None leaves that side of the range open."""
    ages = F.array(*[F.struct(F.lit(a).alias("age"), F.lit(f).alias("tenths")) for a, f in sorted(tenths.items())])
    fanned = (
        refined.select("user_id", "category_code", "event_weight", event_date().alias("_date"))
        .where(F.col("_date").isNotNull())
        .select("*", F.explode(ages).alias("_age"))
        .select(
            F.date_add("_date", F.col("_age.age")).alias("run_date"),
            "user_id",
            "category_code",
            (F.col("event_weight") * F.col("_age.tenths")).alias("_tenths"),
        )
    )
    fanned = fanned.where(_in_range(F.col("run_date"), first_run, last_run))
    return fanned.groupBy("run_date", "user_id", "category_code").agg(
        (F.sum("_tenths") / F.lit(10.0)).alias("final_score")
    )


def _in_range(c: Column, first: dt.date | None, last: dt.date | None) -> Column:
    cond = c.isNotNull()
    if first is not None:
        cond = cond & (c >= F.lit(first))
    if last is not None:
        cond = cond & (c <= F.lit(last))
    return cond


def backfill_product_scores(refined: DataFrame, first_run: dt.date | None, last_run: dt.date | None) -> DataFrame:
    """Yesterday rankings for every run date in [first_run, last_run]: each
    refined row counts for the run date after its own date."""
    shifted = refined.select(
        F.date_add(event_date(), 1).alias("run_date"), "category_code", "product_id", "event_weight"
    ).where(_in_range(F.col("run_date"), first_run, last_run))
    return shifted.groupBy("run_date", "category_code", "product_id").agg(
        F.sum("event_weight").cast("bigint").alias("daily_score")
    )
