"""Event weights and day-age decay."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow import config


def event_weight(c: Column | str, weights: Mapping[str, int] = config.EVENT_WEIGHTS) -> Column:
    """Integer weight of an event type by exact match; anything else, NULL
    included, weighs 0."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for event_type, weight in weights.items():
        expr = (F.when if expr is None else expr.when)(col == event_type, F.lit(weight))
    return (expr.otherwise(F.lit(0)) if expr is not None else F.lit(0)).cast("int")


def decay_tenths(age: Column, tenths: Mapping[int, int] = config.DECAY_TENTHS) -> Column:
    """Decay factor in exact tenths for an age in days; 0 outside the table,
    NULL age included."""
    expr = None
    for days, factor in tenths.items():
        expr = (F.when if expr is None else expr.when)(age == days, F.lit(factor))
    return (expr.otherwise(F.lit(0)) if expr is not None else F.lit(0)).cast("int")
