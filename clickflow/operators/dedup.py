"""Deduplication of enriched events into refined events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow import config


# Columns of an enriched event that follow from the dedup key (the date parts
# from event_time, the weight from event_type).
KEY_DETERMINED: tuple[str, ...] = ("year", "month", "day", "event_weight")


def deduplicate(
    events: DataFrame,
    keys: Sequence[str] = config.DEDUP_KEYS,
    delay: str | None = None,
    determined: Sequence[str] = KEY_DETERMINED,
) -> DataFrame:
    """One row per dedup key, kept whole.

    Batch input keeps, per key, the row with the least remaining columns, so
    the choice is the same on every run and every task retry. It is an
    aggregation, so copies collapse map-side before the shuffle. Columns in
    ``determined`` are functions of the key, so they group along with it
    instead of riding in the kept struct. A stream keeps the first row it
    sees, with ``delay`` as the watermark on ``event_time`` that bounds the
    dedup state."""
    if events.isStreaming:
        if delay is not None:
            events = events.withWatermark("event_time", delay)
        return events.dropDuplicates(list(keys))
    group = list(keys) + [c for c in determined if c in events.columns and c not in keys]
    others = [c for c in events.columns if c not in group]
    if not others:
        return events.dropDuplicates(list(keys))
    kept = events.groupBy(*group).agg(F.min(F.struct(*others)).alias("_kept"))
    return kept.select(*[F.col(c) if c in group else F.col("_kept").getField(c).alias(c) for c in events.columns])
