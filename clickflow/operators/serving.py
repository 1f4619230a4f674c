"""The serving store as tables: key-value records, upserts, expiry, answers.

The store's write log (one row per write: key, member, score, ttl, time,
batch) is the truth; every view below is a fold of it, so applying writes
batch by batch, all at once, or with a batch replayed gives the same table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow import config
from clickflow.functions import (
    decimal_score,
    format_key,
    key_kind,
    key_third_field,
    preference_owner,
    ranking_category,
    whole_score,
)
from clickflow.operators.ranking import list_categories, top_k

_WRITE_ORDER = ("written_at", "write_id")


def utc_instant(value: dt.datetime) -> Column:
    """A timestamp literal for an instant; a naive datetime is read as UTC,
    not in the local zone of the Python process."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)


def serving_records(
    user_scores: DataFrame | None = None,
    product_scores: DataFrame | None = None,
    history: DataFrame | None = None,
    yesterday: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Scores shaped as store records (key, member, score, ttl_seconds) with
    the four key patterns; rows without an owner or member are skipped.
    Columns named in ``keep`` are carried along."""
    shapes = [
        (user_scores, config.LIVE_PREFERENCE_KEY, "user_id", "category_code", "total_score", config.LIVE_TTL_SECONDS),
        (product_scores, config.LIVE_RANKING_KEY, "category_code", "product_id", "pop_score", config.LIVE_TTL_SECONDS),
        (history, config.HISTORY_PREFERENCE_KEY, "user_id", "category_code", "final_score", config.HISTORY_TTL_SECONDS),
        (yesterday, config.YESTERDAY_RANKING_KEY, "category_code", "product_id", "daily_score", config.HISTORY_TTL_SECONDS),
    ]
    parts = [
        df.where(F.col(owner).isNotNull() & F.col(member).isNotNull()).select(
            format_key(pattern, F.col(owner)).alias("key"),
            F.col(member).cast("string").alias("member"),
            F.col(score).cast("double").alias("score"),
            F.lit(ttl).cast("int").alias("ttl_seconds"),
            *keep,
        )
        for df, pattern, owner, member, score, ttl in shapes
        if df is not None
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def upsert(current: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A snapshot with ``updates`` applied: each updated key takes its new
    row, other rows stay, nothing is deleted. Applying the same updates
    twice gives the same table."""
    return current.join(updates.select(*keys).distinct(), list(keys), "left_anti").unionByName(updates)


def _live_preference_keys() -> Column:
    return F.col("key").startswith("pref:user:") & F.col("key").endswith(":today")


def _live_ranking_keys() -> Column:
    return F.col("key").startswith("cat:rank:") & F.col("key").endswith(":today")


def _daily_keys() -> Column:
    return F.col("key").endswith(":history") | F.col("key").endswith(":yesterday")


def latest_writes(writes: DataFrame, keys: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Per ``keys``, the ``fields`` of the latest write by (written_at,
    write_id). A max over a struct, so it combines map-side before the
    shuffle."""
    latest = F.max(F.struct(*_WRITE_ORDER, *[f for f in fields if f not in _WRITE_ORDER])).alias("_w")
    return writes.groupBy(*keys).agg(latest).select(*keys, *[F.col("_w").getField(f).alias(f) for f in fields])


def upsert_live_preferences(writes: DataFrame) -> DataFrame:
    """Serving table of live preferences: each (user, category) holds the
    total of its latest write; members are never deleted."""
    latest = latest_writes(
        writes.where(_live_preference_keys()), ["key", "member"], ["score", "batch_id", "written_at"]
    )
    return latest.select(
        preference_owner(F.col("key")).alias("user_id"),
        F.col("member").alias("category_code"),
        whole_score("score").alias("total_score"),
        "batch_id",
        "written_at",
    )


def upsert_live_rankings(writes: DataFrame) -> DataFrame:
    """Serving table of live rankings: each (category, product) holds the
    total of its latest write; products are never removed."""
    latest = latest_writes(writes.where(_live_ranking_keys()), ["key", "member"], ["score", "batch_id", "written_at"])
    return latest.select(
        ranking_category(F.col("key")).alias("category_code"),
        F.col("member").alias("product_id"),
        whole_score("score").alias("pop_score"),
        "batch_id",
        "written_at",
    )


def upsert_history_scores(writes: DataFrame) -> DataFrame:
    """Serving table of the daily results: per (key, member) the latest
    write; members missing from a newer run keep their older score."""
    return latest_writes(writes.where(_daily_keys()), ["key", "member"], ["score", "batch_id", "written_at"])


def history_replace(writes: DataFrame) -> DataFrame:
    """Daily results where each key holds only the members of its latest run
    (greatest batch_id), each with its latest write in that run."""
    daily = writes.where(_daily_keys())
    per_member = daily.groupBy("key", "member").agg(
        F.max(F.struct("batch_id", *_WRITE_ORDER, "score")).alias("_w")
    )
    latest_run = daily.groupBy("key").agg(F.max("batch_id").alias("_run"))
    kept = per_member.join(latest_run, "key").where(F.col("_w.batch_id") == F.col("_run"))
    return kept.select(
        "key",
        "member",
        F.col("_w.score").alias("score"),
        F.col("_w.batch_id").alias("batch_id"),
        F.col("_w.written_at").alias("written_at"),
    )


def score_changelog(writes: DataFrame) -> DataFrame:
    """Changelog of live updates: one row per (key, member, batch_id), the
    last write of that batch, so a retried write appears once. Rows hold
    totals, not deltas."""
    latest = latest_writes(writes.where(F.col("key").endswith(":today")), ["key", "member", "batch_id"], ["score", "written_at"])
    kind = (
        F.when(F.col("key").startswith("pref:user:"), F.lit("preference"))
        .when(F.col("key").startswith("cat:rank:"), F.lit("ranking"))
    )
    return latest.select(kind.alias("kind"), "key", "member", "batch_id", "score", "written_at")


def _expiry(writes: DataFrame) -> Column:
    """When the key of a write expires: as a snapshot says, or by the write's time to live."""
    known = [F.col("expires_at")] if "expires_at" in writes.columns else []
    lived = [F.expr("timestampadd(SECOND, ttl_seconds, written_at)")] if "ttl_seconds" in writes.columns else []
    return F.coalesce(*known, *lived)


def _with_previous_expiry(writes: DataFrame, bucket: str, by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The writes with their ``_expiry``; the same with ``_prev_expiry``, that
    of the write before in the key's time bucket; and one row per key and
    bucket with the expiry left by the bucket before.

    As the predecessor of a write is found within (key, bucket) groups, a key
    with a huge share of all writes is still split over many tasks. The rows
    per key of the third table are bounded by the span's bucket count. Each
    value of the columns ``by`` is a store of its own."""
    w = writes.select(
        *by,
        "key",
        "member",
        "score",
        "write_id",
        "written_at",
        _expiry(writes).alias("_expiry"),
        F.date_trunc(bucket, "written_at").alias("_bucket"),
    )
    in_bucket = Window.partitionBy(*by, "key", "_bucket").orderBy(*_WRITE_ORDER)
    flagged = w.withColumn("_prev_expiry", F.lag("_expiry").over(in_bucket))
    inner_restart = F.when(F.col("written_at") >= F.col("_prev_expiry"), F.struct(*_WRITE_ORDER))
    # Same partitioning as the window, so no shuffle.
    buckets = flagged.groupBy(*by, "key", "_bucket").agg(
        F.min(F.struct(*_WRITE_ORDER)).alias("_first"),
        F.max(F.struct(*_WRITE_ORDER, "_expiry")).alias("_last"),
        F.max(inner_restart).alias("_inner"),
    )
    by_bucket = Window.partitionBy(*by, "key").orderBy("_bucket")
    return w, flagged, buckets.withColumn("_prev_expiry", F.lag(F.col("_last._expiry")).over(by_bucket))


def key_lapses(writes: DataFrame, bucket: str = "hour") -> DataFrame:
    """One row per write that came at or after the expiry left by its key's
    previous write: the write, its key, that expiry and its own time."""
    _, flagged, edges = _with_previous_expiry(writes, bucket)
    firsts = edges.select(F.col("_first.write_id").alias("write_id"), "key", "_prev_expiry", F.col("_first.written_at").alias("written_at"))
    found = flagged.select("write_id", "key", "_prev_expiry", "written_at").unionByName(firsts)
    return found.where(F.col("written_at") >= F.col("_prev_expiry")).select(
        "write_id", "key", F.col("_prev_expiry").alias("lapsed_at"), F.col("written_at").alias("restarted_at")
    )


def store_snapshot(writes: DataFrame, as_of: dt.datetime | str, bucket: str = "hour", by: Sequence[str] = ()) -> DataFrame:
    """The store at ``as_of`` as writes that give the same store again: of each
    alive key the members written since its latest restart, each with its latest
    write and ``expires_at``, when the key lapses.

    A later state follows from a snapshot and the writes after it; older writes
    are not needed, and do no harm. ``as_of`` may name a column, so that many
    states are folded at once; ``by`` lists the columns that tell them apart."""
    at = F.col(as_of) if isinstance(as_of, str) else utc_instant(as_of)
    w, _, edges = _with_previous_expiry(writes.where(F.col("written_at") <= at), bucket, by)
    edge_restart = F.when(
        F.col("_prev_expiry").isNull() | (F.col("_first.written_at") >= F.col("_prev_expiry")), F.col("_first")
    )
    per_key = edges.groupBy(*by, "key").agg(
        F.max(F.greatest(edge_restart, F.col("_inner"))).alias("_restart"), F.max("_last").alias("_last")
    )
    alive = per_key.where(at < F.col("_last._expiry")).select(*by, "key", "_restart", F.col("_last._expiry").alias("expires_at"))
    members = w.groupBy(*by, "key", "member").agg(F.max(F.struct(*_WRITE_ORDER, "score")).alias("_w"))
    kept = members.join(alive, [*by, "key"]).where(
        F.struct(F.col("_w.written_at"), F.col("_w.write_id")) >= F.col("_restart")
    )
    return kept.select(*by, "key", "member", "_w.score", "_w.written_at", "_w.write_id", "expires_at")


def store_state(writes: DataFrame, as_of: dt.datetime, bucket: str = "hour") -> DataFrame:
    """The store at ``as_of`` (a naive datetime is UTC): alive keys and the
    members written since each key's latest restart, with their latest score
    and write time.

    A write renews its whole key until ``written_at + ttl_seconds``; a write
    at or after the expiry left by the key's previous write finds the key
    lapsed, so it restarts empty."""
    return store_snapshot(writes, as_of, bucket).select("key", "member", "score", "written_at")


def serving_user_preference(state: DataFrame, k: int = config.TOP_CATEGORIES_K, by: Sequence[str] = ()) -> DataFrame:
    """Every owner's top ``k`` categories from the store: history and today
    scores, each truncated toward zero, added per member (a missing side
    counts 0); ties by member ascending. Each value of the columns ``by`` is a
    store of its own."""
    prefs = state.where(
        F.col("key").startswith("pref:user:") & key_kind(F.col("key")).isin("today", "history")
    ).select(
        *by,
        preference_owner(F.col("key")).alias("user_id"),
        F.col("member").alias("category_code"),
        F.coalesce(whole_score("score"), F.lit(0)).alias("_part"),
    )
    combined = prefs.groupBy(*by, "user_id", "category_code").agg(F.sum("_part").cast("bigint").alias("score"))
    ranked = top_k(combined, [*by, "user_id"], [F.col("score").desc(), F.col("category_code").asc()], k)
    return ranked.select(*by, "user_id", "rank", "category_code", "score")


def serving_top_products(state: DataFrame, k: int = config.TOP_PRODUCTS_K, by: Sequence[str] = ()) -> DataFrame:
    """Every live ranking's top ``k`` members by stored score, ties by member
    descending; the score shown is truncated toward zero. Each value of the
    columns ``by`` is a store of its own."""
    ranking = state.where(_live_ranking_keys()).select(
        *by,
        ranking_category(F.col("key")).alias("category_code"),
        F.col("member").alias("product_id"),
        decimal_score("score").alias("_stored"),
        whole_score("score").alias("score"),
    )
    ranked = top_k(ranking, [*by, "category_code"], [F.col("_stored").desc(), F.col("product_id").desc()], k)
    return ranked.select(*by, "category_code", "rank", "product_id", "score")


def serving_categories(state: DataFrame, fallback: Sequence[str] = config.FALLBACK_CATEGORIES) -> DataFrame:
    """Categories with a live ranking key (third ':' field), ascending, with
    the fixed fallback when there are none."""
    categories = state.where(_live_ranking_keys()).select(key_third_field(F.col("key")).alias("category_code")).distinct()
    return list_categories(categories, fallback)


def lookup_keys(owners: Sequence[str]) -> list[str]:
    """Preference keys of the given owners, today and history."""
    return [
        pattern.format(owner=owner)
        for owner in owners
        for pattern in (config.LIVE_PREFERENCE_KEY, config.HISTORY_PREFERENCE_KEY)
    ]


def score_lookup(state: DataFrame, owners: Sequence[str]) -> DataFrame:
    """All current preference scores of the given users; exact key match,
    unknown users give nothing."""
    found = state.where(F.col("key").isin(lookup_keys(owners)))
    return found.select(
        preference_owner(F.col("key")).alias("user_id"),
        key_kind(F.col("key")).alias("kind"),
        F.col("member").alias("category_code"),
        "score",
    )
