"""Shared test helpers: building raw rows and comparing result multisets."""

from __future__ import annotations

import collections
import datetime as dt
from collections.abc import Iterable, Sequence

from clickflow.schema import ARCHIVE_FIELDS


def normalize(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    if isinstance(value, list):
        return tuple(normalize(v) for v in value)
    return value


def multiset(rows: Iterable[Sequence]) -> collections.Counter:
    return collections.Counter(tuple(normalize(v) for v in row) for row in rows)


def archive_rows(spark, rows: Sequence[dict]):
    """An archive DataFrame of all-text columns from dicts (missing keys are NULL)."""
    schema = ", ".join(f"{c} string" for c in ARCHIVE_FIELDS)
    return spark.createDataFrame([tuple(r.get(c) for c in ARCHIVE_FIELDS) for r in rows], schema)
