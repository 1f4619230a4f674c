"""Root category of a dotted category path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow import config


def root_category(c: Column | str, default: str = config.DEFAULT_CATEGORY) -> Column:
    """NULL or empty path -> ``default``; otherwise the text before the first
    dot (all of it when there is none). Nothing is trimmed or case-folded,
    so '.x' gives empty text."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull() | (col == ""), F.lit(default)).otherwise(F.substring_index(col, ".", 1))
