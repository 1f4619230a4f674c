"""Typing and weighting of raw events, shared by batch and stream."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow import config
from clickflow.functions import event_weight, parse_event_time, root_category
from clickflow.schema import ENRICHED_FIELDS


def with_date_parts(df: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Adds the UTC calendar fields ``year``, ``month``, ``day`` (INT) of a
    timestamp column; all NULL for a NULL time."""
    t = F.col(time_col)
    return df.withColumns({"year": F.year(t), "month": F.month(t), "day": F.dayofmonth(t)})


def enrich(
    raw: DataFrame,
    weights: Mapping[str, int] = config.EVENT_WEIGHTS,
    default_category: str = config.DEFAULT_CATEGORY,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Raw text events to typed, weighted events in one projection.

    Parsed ``event_time``, its date parts, the root ``category_code`` and the
    integer ``event_weight``; the other fields stay as text, and ``keep``
    columns (such as a record's partition and offset) ride along in front.
    No row is removed, so it serves a stream as well as a batch."""
    typed = raw.select(
        *keep,
        parse_event_time("event_time").alias("event_time"),
        F.col("event_type"),
        F.col("product_id"),
        F.col("category_id"),
        root_category("category_code", default_category).alias("category_code"),
        F.col("user_id"),
        F.col("user_session"),
        event_weight("event_type", weights).alias("event_weight"),
    )
    # The parsed time feeds four columns; a projection of its own keeps
    # Spark from inlining (and re-running) the parse in each of them.
    return with_date_parts(typed).select(*keep, *ENRICHED_FIELDS)
