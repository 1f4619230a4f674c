"""Streaming live scores: running totals per key in update mode, fanned out
each micro-batch to the store, the changelog and (rankings) day markers."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickflow import config
from clickflow.operators.dedup import deduplicate
from clickflow.operators.gating import closed_days, closed_days_fill_gaps, closing_bounds, high_water_mark
from clickflow.operators.serving import serving_records
from clickflow.sinks.changelog import write_changelog
from clickflow.sinks.export import ScoreStore
from clickflow.session import shuffle_partitions
from clickflow.streaming.checkpoints import aggregation_state, query_id
from clickflow.sinks.markers import read_bounds, write_bounds, write_day_markers

PREFERENCE = "preference"
RANKING = "ranking"

_GROUPS = {PREFERENCE: ("user_id", "category_code"), RANKING: ("category_code", "product_id")}
_SCORE = {PREFERENCE: "total_score", RANKING: "pop_score"}


def live_score_updates(
    events: DataFrame,
    kind: str,
    delay: str = config.WATERMARK_DELAY,
    dedup: bool = False,
    period: str | None = None,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Running weight total and latest event time per key.

    By default every record counts (no dedup, no late drop: with no time in
    the key, the watermark evicts nothing). ``dedup=True`` first drops
    duplicates as the refine job does; ``period="day"`` keys totals by UTC
    calendar day so the state of a day is dropped once the watermark passes
    its end (rows without a time do not count then). ``first_event_time``
    (the key's earliest event) lets day closing find the first date seen.

    ``carried`` is a stream of totals to start from (``carry_totals``); each
    counts like one more event with the weight of them all."""
    if carried is not None:
        if dedup or period:
            raise ValueError("only plain totals can be carried over")
        own = events.select(*_GROUPS[kind], F.col("event_weight").cast("bigint"), "event_time", F.col("event_time").alias("first_event_time"))
        events = own.unionByName(carried)
    if dedup:
        events = deduplicate(events, delay=delay)
    else:
        events = events.withWatermark("event_time", delay)
    keys = [F.col(c) for c in _GROUPS[kind]]
    if period == "day":
        events = events.where(F.col("event_time").isNotNull())
        keys.append(F.window("event_time", "1 day"))
    elif period is not None:
        raise ValueError(f"unknown period {period!r}")
    agg = events.groupBy(*keys).agg(
        F.sum("event_weight").cast("bigint").alias(_SCORE[kind]),
        F.max("event_time").alias("event_time"),
        F.min("event_time" if carried is None else "first_event_time").alias("first_event_time"),
    )
    if period == "day":
        agg = agg.withColumn("event_date", F.to_date(F.col("window.start"))).drop("window")
    return agg


def carry_totals(spark: SparkSession, checkpoint: str, kind: str, folder: str) -> DataFrame:
    """The totals of a stopped score job as a stream for the job that takes over.

    They are read from the state in the old job's ``checkpoint`` and kept in
    ``folder``, so the new job can have another query, another checkpoint and
    another number of state partitions, and never reads the old records."""
    values = ["event_weight", "event_time", "first_event_time"]
    totals = aggregation_state(spark, checkpoint, list(_GROUPS[kind]), values)
    totals.write.mode("errorifexists").parquet(folder)
    return spark.readStream.schema(totals.schema).parquet(folder)


def close_days(batch: DataFrame, markers_root: str, fill_gaps: bool = False) -> None:
    """Close days from a micro-batch's latest event time and write their
    markers. By default only the day before the latest event closes;
    ``fill_gaps`` closes every date from the first event date seen so far,
    keeping the running bounds (one row) beside the markers."""
    if not fill_gaps:
        write_day_markers(closed_days(high_water_mark(batch)), markers_root)
        return
    spark = batch.sparkSession
    seen = closing_bounds(batch, first_col="first_event_time").unionByName(read_bounds(spark, markers_root))
    merged = seen.agg(F.min("first_date").alias("first_date"), F.max("high_water").alias("high_water")).first()
    bounds = spark.createDataFrame([(merged.first_date, merged.high_water)], "first_date date, high_water timestamp")
    write_bounds(bounds, markers_root)
    write_day_markers(closed_days_fill_gaps(bounds), markers_root)


def fan_out(
    kind: str,
    changelog_path: str,
    store: ScoreStore | None = None,
    markers_root: str | None = None,
    fill_gaps: bool = False,
    checkpoint: str | None = None,
) -> Callable[[DataFrame, int], None]:
    """The per-micro-batch step: push changed totals to the store, write
    them to the changelog partition of the batch, and for rankings close
    finished days and write their markers. The batch is cached once for the
    two or three uses. Store and changelog keep the batches of each streaming
    query, known by its ``checkpoint``, apart."""

    def step(batch: DataFrame, batch_id: int) -> None:
        writer = query_id(batch.sparkSession, checkpoint) if checkpoint else "batch"
        batch.persist()
        try:
            if store is not None:
                if kind == PREFERENCE:
                    records = serving_records(user_scores=batch.where(F.col("user_id").isNotNull()))
                else:
                    records = serving_records(product_scores=batch.where(F.col("product_id").isNotNull()))
                store.write(records, f"{kind}-{writer}", batch_id)
            write_changelog(batch, changelog_path, batch_id, writer)
            if markers_root is not None:
                close_days(batch, markers_root, fill_gaps)
        finally:
            batch.unpersist()

    return step


def start_live_scores(
    updates: DataFrame,
    kind: str,
    changelog_path: str,
    checkpoint: str,
    trigger: Mapping[str, object] | None = None,
    store: ScoreStore | None = None,
    markers_root: str | None = None,
    query_name: str | None = None,
    fill_gaps: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Emit changed keys each micro-batch (update mode) into ``fan_out``.
    The checkpoint keeps offsets and the running totals across restarts;
    ``state_partitions`` sizes the totals' state of a fresh checkpoint."""
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(fan_out(kind, changelog_path, store, markers_root, fill_gaps, checkpoint))
        .option("checkpointLocation", checkpoint)
        .trigger(**dict(trigger or {"processingTime": config.SCORES_TRIGGER}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    with shuffle_partitions(updates.sparkSession, state_partitions):
        return writer.start()
