"""Reading stored score text as numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_score(c: Column | str) -> Column:
    """Stored score text as an exact decimal; NULL when it is not a number.
    '21.799999999999997' stays exactly that, so truncation never rounds up."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast("decimal(38,18)")


def whole_score(c: Column | str) -> Column:
    """Stored score text truncated toward zero to a whole number:
    '21.799999999999997' -> 21, '-2.1' -> -2."""
    return decimal_score(c).try_cast("bigint")
