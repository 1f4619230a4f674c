"""The daily history job and the scheduler's catch-up."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickflow import config
from clickflow.operators import gating, history, serving
from clickflow.plans import events
from clickflow.session import checkpoint_root, shuffle_partitions, use_utc, work_dir
from clickflow.sinks.export import ScoreStore
from clickflow.sinks.refined import compact_day, compact_days
from clickflow.sources.refined import read_refined
from clickflow.sources.tables import read_table

log = logging.getLogger(__name__)

_PREFERENCE_SCHEMA = "user_id string, category_code string, final_score double"

#: Rows that one task groups in the catch-up, whose input has no upper bound.
GROUPED_ROWS = 500_000


def grouping_tasks(rows: int, least: int) -> int:
    """Tasks to group so many rows in, ``least`` or more, so that what one of them holds in memory doesn't grow with the table."""
    return max(least, -(-rows // GROUPED_ROWS))


def publish_daily(store: ScoreStore, preferences: DataFrame, products: DataFrame) -> None:
    """Upsert the history preferences and yesterday's rankings of one or more
    run dates (column ``run_date``) into the store, TTL 2 days.

    The batch of a run date is yyyyMMdd, so running a date again replaces its
    own writes. Write times ascend with the run date, as if the dates had been
    run one after the other."""
    date = F.col("run_date")
    store.write(
        serving.serving_records(history=preferences, yesterday=products, keep=["run_date"]),
        "daily",
        F.date_format(date, "yyyyMMdd"),
        F.timestamp_add("MICROSECOND", F.date_diff(date, F.current_date()), F.current_timestamp()),
    )


def marker_exists(markers: DataFrame, run_date: dt.date) -> bool:
    """Whether the day marker of ``run_date`` exists (exact key)."""
    key = config.MARKER_KEY.format(date=run_date.isoformat())
    return bool(markers.where(F.col("key") == key).limit(1).count())


def run_daily_batch(
    spark: SparkSession,
    refined_path: str,
    markers: DataFrame,
    run_date: dt.date,
    store: ScoreStore,
    compact: bool = True,
) -> DataFrame:
    """Daily job for run date D, once D's marker exists.

    Reads only the partitions of D-3 .. D-1, publishes the decayed
    preferences and yesterday's ranking (TTL 2 days) to the store, logs
    the two row counts (observed during the write, no second pass),
    compacts day D, and returns the history preferences. The preferences
    are checkpointed, so the store write and the caller share one
    computation. Without the marker it writes nothing and returns no rows."""
    use_utc(spark)
    checkpoint_root(spark)
    if not marker_exists(markers, run_date):
        log.info("daily job for %s waits for its marker", run_date)
        return spark.createDataFrame([], _PREFERENCE_SCHEMA)
    refined = read_refined(spark, refined_path, run_date - dt.timedelta(days=3), run_date - dt.timedelta(days=1))
    prefs = history.decayed_preferences(refined, run_date).checkpoint()
    products = history.daily_product_scores(refined, run_date)
    pref_count, product_count = Observation("preferences"), Observation("products")
    publish_daily(
        store,
        prefs.observe(pref_count, F.count(F.lit(1)).alias("rows")).withColumn("run_date", F.lit(run_date)),
        products.observe(product_count, F.count(F.lit(1)).alias("rows")).withColumn("run_date", F.lit(run_date)),
    )
    log.info(
        "daily job %s: %s preference rows, %s product rows",
        run_date,
        pref_count.get.get("rows"),
        product_count.get.get("rows"),
    )
    if compact:
        compact_day(spark, refined_path, run_date)
    return prefs


def ready_dates(runs: DataFrame, markers: DataFrame) -> list[dt.date]:
    """The requested run dates that have their marker, ascending; the others
    are logged. One row per requested calendar date reaches the caller."""
    gate = gating.ready_days(runs, markers).where(F.col("run_date").isNotNull()).collect()
    waiting = sorted(r.run_date for r in gate if not r.ready)
    if waiting:
        log.info("run dates waiting for markers: %s", ", ".join(str(d) for d in waiting))
    return sorted({r.run_date for r in gate if r.ready})


def log_published(writes: DataFrame, dates: list[dt.date]) -> None:
    """Log how many rows of both daily results the store has of each run date."""
    runs = writes.where(F.col("batch_id").isin([int(d.strftime("%Y%m%d")) for d in dates]))
    counts = runs.groupBy("batch_id").agg(
        F.count_if(F.col("key").endswith(":history")).alias("preferences"), F.count_if(F.col("key").endswith(":yesterday")).alias("products")
    )
    for r in sorted(counts.collect()):
        log.info("catch-up %s: %s preference rows, %s product rows", r.batch_id, r.preferences, r.products)


def run_scheduled_backfill(
    refined: DataFrame, runs: DataFrame, markers: DataFrame, store: ScoreStore | None = None
) -> DataFrame:
    """Catch-up over every requested run date whose marker exists; its history
    preferences per run date.

    All ready dates are computed in one job (refined rows fanned out to the
    run dates that see them, then one aggregation), which gives each date
    exactly what its own run gives; waiting dates are logged. Only the days
    that some ready date can see are read. With a store, preferences and
    yesterday's rankings are published as the daily job does. The result is
    checkpointed, so the store write and the caller share one computation."""
    checkpoint_root(refined.sparkSession)
    ready = ready_dates(runs, markers)
    if not ready:
        return history.backfill_history(refined.limit(0), None, None)
    first, last = ready[0], ready[-1]
    seen = history.trailing_days(refined, last, days=(last - first).days + max(config.DECAY_TENTHS))
    requested = F.col("run_date").isin(ready)
    # Both results need only these columns, and reading (and deduplicating) the events is most of the work.
    seen = seen.select("user_id", "category_code", "product_id", "event_weight", *config.PARTITION_COLUMNS).persist()
    spark = refined.sparkSession
    try:
        # Each event counts for several run dates.
        tasks = grouping_tasks(seen.count() * len(config.DECAY_TENTHS), int(spark.conf.get("spark.sql.shuffle.partitions")))
        with shuffle_partitions(spark, tasks):
            result = history.backfill_history(seen, first, last).where(requested).checkpoint()
            if store is not None:
                publish_daily(store, result, history.backfill_product_scores(seen, first, last).where(requested))
                log_published(store.read(spark), ready)
    finally:
        seen.unpersist()
    return result


def run_catchup(spark: SparkSession, refined_path: str, runs: DataFrame, markers: DataFrame, store: ScoreStore) -> DataFrame:
    """Catch-up on a stored refined table: publish both daily results of every
    ready date, compact those days, and return what the store then holds, with
    the run date that wrote each score last."""
    use_utc(spark)
    run_scheduled_backfill(read_refined(spark, refined_path), runs, markers, store)
    compact_days(spark, refined_path, ready_dates(runs, markers))
    writes = store.read(spark)
    # A member has one write per run date at most, so no task gets many of one key.
    tasks = grouping_tasks(writes.count(), spark.sparkContext.defaultParallelism)
    held = serving.upsert_history_scores(writes.repartition(tasks, "key", "member"))
    run_date = F.to_date(F.col("batch_id").cast("string"), "yyyyMMdd")
    return held.select("key", "member", F.col("score").cast("double").alias("score"), run_date.alias("run_date"))


def scheduled_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Catch-up over the requested runs of ``batch_runs`` gated by
    ``day_markers``, on the refined rows of the archive."""
    use_utc(spark)
    return run_scheduled_backfill(
        events.refined_events(spark, root),
        read_table(spark, root, "batch_runs"),
        read_table(spark, root, "day_markers"),
        ScoreStore(work_dir(spark, "backfill-store")),
    )


SCHEDULED_BACKFILL_SQL = f"""
WITH r AS (SELECT DISTINCT ds FROM batch_runs),
ready AS (SELECT try_strptime(ds, '%Y-%m-%d')::DATE AS run_date FROM r
          WHERE EXISTS (SELECT 1 FROM day_markers m WHERE m.key = 'status/streaming_done_' || r.ds || '.done')),
b AS ({events.BACKFILL_HISTORY_SQL.replace("BETWEEN DATE '2019-10-01' AND DATE '2019-12-01'", "IS NOT NULL")})
SELECT b.* FROM b WHERE run_date IN (SELECT run_date FROM ready)"""
