"""Serving-store key formatting and parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_key(pattern: str, owner: Column) -> Column:
    """Key text for a pattern such as 'pref:user:{owner}:today'; NULL owner
    gives NULL, never the text 'null'."""
    head, tail = pattern.split("{owner}")
    return F.concat(F.lit(head), owner.cast("string"), F.lit(tail))


def preference_owner(key: Column) -> Column:
    """User of a 'pref:user:{user}:{kind}' key: the text between 'pref:user:'
    and the last ':'."""
    return F.regexp_extract(key, r"^pref:user:(.*):[^:]*$", 1)


def ranking_category(key: Column, kind: str = "today") -> Column:
    """Category of a 'cat:rank:{category}:{kind}' key: the text between the
    prefix and the kind, which may hold ':' or be empty."""
    return F.regexp_extract(key, r"^cat:rank:(.*):" + kind + "$", 1)


def key_kind(key: Column) -> Column:
    """Last ':'-separated field of a key ('today', 'history', ...)."""
    return F.substring_index(key, ":", -1)


def key_third_field(key: Column) -> Column:
    """Third ':'-separated field of a key: 'cat:rank:tools:pro:today' gives
    'tools', 'cat:rank::today' gives empty text."""
    return F.split_part(key, F.lit(":"), F.lit(3))
