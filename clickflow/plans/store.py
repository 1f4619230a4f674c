"""Jobs over the serving store's write log (``score_writes``): upserted
serving tables, the changelog, expiry and the serving answers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import config
from clickflow.operators import ranking, serving
from clickflow.plans import sql
from clickflow.session import use_utc, work_dir
from clickflow.sinks.export import FolderClient, StoreClient, confirm_delivery, read_folder
from clickflow.sinks.export import export_scores as export_records
from clickflow.sources.tables import read_table

AS_OF = config.DEFAULT_AS_OF


def writes(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "score_writes")


def _latest(filter_sql: str, keys: str) -> str:
    return f"""(SELECT * FROM (
  SELECT *, CAST(written_at AS TIMESTAMP) AS _at,
         row_number() OVER (PARTITION BY {keys} ORDER BY written_at DESC, write_id DESC) AS _rn
  FROM score_writes WHERE {filter_sql}) WHERE _rn = 1)"""


_WHOLE = "CAST(trunc(try_cast(score AS DECIMAL(38,18))) AS BIGINT)"


def upsert_live_preferences(spark: SparkSession, root: str) -> DataFrame:
    """Live preferences folded to each member's latest total."""
    return serving.upsert_live_preferences(writes(spark, root))


UPSERT_LIVE_PREFERENCES_SQL = f"""
SELECT regexp_extract(key, '^pref:user:(.*):[^:]*$', 1) AS user_id, member AS category_code,
       {_WHOLE} AS total_score, batch_id, _at AS written_at
FROM {_latest("starts_with(key, 'pref:user:') AND ends_with(key, ':today')", "key, member")}"""


def upsert_live_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Live rankings folded to each product's latest total."""
    return serving.upsert_live_rankings(writes(spark, root))


UPSERT_LIVE_RANKINGS_SQL = f"""
SELECT regexp_extract(key, '^cat:rank:(.*):today$', 1) AS category_code, member AS product_id,
       {_WHOLE} AS pop_score, batch_id, _at AS written_at
FROM {_latest("starts_with(key, 'cat:rank:') AND ends_with(key, ':today')", "key, member")}"""


def upsert_history_scores(spark: SparkSession, root: str) -> DataFrame:
    """Daily results upserted by key; older members stay."""
    return serving.upsert_history_scores(writes(spark, root))


UPSERT_HISTORY_SCORES_SQL = f"""
SELECT key, member, score, batch_id, _at AS written_at
FROM {_latest("ends_with(key, ':history') OR ends_with(key, ':yesterday')", "key, member")}"""


def history_replace(spark: SparkSession, root: str) -> DataFrame:
    """Daily results where each key keeps only its latest run's members."""
    return serving.history_replace(writes(spark, root))


HISTORY_REPLACE_SQL = """
WITH d AS (SELECT *, max(batch_id) OVER (PARTITION BY key) AS _run FROM score_writes
           WHERE ends_with(key, ':history') OR ends_with(key, ':yesterday')),
r AS (SELECT *, row_number() OVER (PARTITION BY key, member ORDER BY written_at DESC, write_id DESC) AS _rn
      FROM d WHERE batch_id = _run)
SELECT key, member, score, batch_id, CAST(written_at AS TIMESTAMP) AS written_at FROM r WHERE _rn = 1"""


def score_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Live updates keyed by (key, member, batch_id), retries collapsed."""
    return serving.score_changelog(writes(spark, root))


SCORE_CHANGELOG_SQL = f"""
SELECT CASE WHEN starts_with(key, 'pref:user:') THEN 'preference' WHEN starts_with(key, 'cat:rank:') THEN 'ranking' END AS kind,
       key, member, batch_id, score, _at AS written_at
FROM {_latest("ends_with(key, ':today')", "key, member, batch_id")}"""


def store_state(spark: SparkSession, root: str) -> DataFrame:
    """The store at the stock instant."""
    return serving.store_state(writes(spark, root), AS_OF)


def expire_scores(spark: SparkSession, root: str) -> DataFrame:
    """Alive keys at the stock instant and the members they hold."""
    return store_state(spark, root)


EXPIRE_SCORES_SQL = f"{sql.STORE_STATE} SELECT * FROM state"


def serving_user_preference(spark: SparkSession, root: str) -> DataFrame:
    """Every user's top three categories from the store."""
    return serving.serving_user_preference(store_state(spark, root))


SERVING_USER_PREFERENCE_SQL = f"""{sql.STORE_STATE},
p AS (SELECT regexp_extract(key, '^pref:user:(.*):[^:]*$', 1) AS user_id, member AS category_code,
             coalesce({_WHOLE}, 0) AS part
      FROM state WHERE starts_with(key, 'pref:user:') AND split_part(key, ':', -1) IN ('today', 'history')),
c AS (SELECT user_id, category_code, CAST(sum(part) AS BIGINT) AS score FROM p GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, category_code ASC) AS rank FROM c)
SELECT user_id, CAST(rank AS INTEGER) AS rank, category_code, score FROM r WHERE rank <= 3"""


def serving_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Every live ranking's top five products from the store."""
    return serving.serving_top_products(store_state(spark, root))


SERVING_TOP_PRODUCTS_SQL = f"""{sql.STORE_STATE},
r AS (SELECT regexp_extract(key, '^cat:rank:(.*):today$', 1) AS category_code, member AS product_id,
             {_WHOLE} AS score,
             row_number() OVER (PARTITION BY key ORDER BY try_cast(score AS DECIMAL(38,18)) DESC, member DESC) AS rank
      FROM state WHERE starts_with(key, 'cat:rank:') AND ends_with(key, ':today'))
SELECT category_code, CAST(rank AS INTEGER) AS rank, product_id, score FROM r WHERE rank <= 5"""


def serving_categories(spark: SparkSession, root: str) -> DataFrame:
    """Categories with a live ranking in the store, or the fallback."""
    return serving.serving_categories(store_state(spark, root))


SERVING_CATEGORIES_SQL = f"""{sql.STORE_STATE},
c AS (SELECT DISTINCT split_part(key, ':', 3) AS category_code FROM state
      WHERE starts_with(key, 'cat:rank:') AND ends_with(key, ':today'))
SELECT CAST(row_number() OVER (ORDER BY category_code) AS INTEGER) AS position, category_code FROM c
UNION ALL
SELECT * FROM (VALUES (1, 'electronics'), (2, 'appliances')) f(position, category_code)
WHERE NOT EXISTS (SELECT 1 FROM c)"""


def dashboard_insight(spark: SparkSession, root: str) -> DataFrame:
    """Top three categories per user with positions and pie shares."""
    return ranking.preference_shares(serving.serving_user_preference(store_state(spark, root)))


DASHBOARD_INSIGHT_SQL = f"""
SELECT user_id, rank, category_code, score,
       CASE WHEN score > 0 THEN score / sum(CASE WHEN score > 0 THEN score END) OVER (PARTITION BY user_id) END AS share
FROM ({SERVING_USER_PREFERENCE_SQL})"""



#: Time of day at which past answers are shown, and days between two snapshots.
ANSWER_HOUR, SNAPSHOT_DAYS = 3, 7


def answer_history(spark: SparkSession, root: str, every: int = SNAPSHOT_DAYS) -> DataFrame:
    """Both of the dashboard's answers at ANSWER_HOUR of every day.

    A snapshot of the store is written for every seventh day, made from the one
    before and the writes since. Each answer is read from its latest snapshot and
    the writes after that, all days in one job."""
    log = writes(spark, root)
    # The date of the first answer that sees a write.
    shifted = F.expr(f"timestampadd(HOUR, -{ANSWER_HOUR}, written_at)")
    day = F.date_add(F.to_date(shifted), F.when(shifted > F.date_trunc("DAY", shifted), 1).otherwise(0))
    first, last = log.agg(F.min(day), F.max(day)).first()
    if first is None:
        first = last = AS_OF.date()
    numbered = log.select("key", "member", "score", "written_at", "write_id", F.expr("timestampadd(SECOND, ttl_seconds, written_at)").alias("expires_at"), F.datediff(day, F.lit(first)).alias("_n"))
    final, folder = (last - first).days, work_dir(spark, "snapshots")

    def instant(n: int) -> dt.datetime:
        return dt.datetime.combine(first + dt.timedelta(days=n), dt.time(ANSWER_HOUR), dt.timezone.utc)

    parts, held = [], None
    for n in range(every, final + 1, every):
        since = numbered.where((F.col("_n") > (n - every if n > every else -1)) & (F.col("_n") <= n)).drop("_n")
        serving.store_snapshot(since if held is None else held.unionByName(since), instant(n)).write.parquet(f"{folder}/{n}")
        held = spark.read.parquet(f"{folder}/{n}").select(*since.columns)
        parts.append(held.withColumns({"_from": F.lit(n), "_until": F.lit(n + every - 1)}))
    # A write counts for the answers from its own to the last before the next snapshot.
    until = every * F.greatest(F.lit(1), F.ceil(F.col("_n") / every)).cast("int") - 1
    parts.append(numbered.withColumns({"_from": F.col("_n"), "_until": until}).drop("_n"))
    answers = F.sequence("_from", F.least("_until", F.lit(final)))
    seen = reduce(DataFrame.unionByName, parts).where(F.col("_from") <= F.least("_until", F.lit(final))).withColumn("_n", F.explode(answers))
    seen = seen.withColumn("as_of", F.timestamp_add("DAY", "_n", F.lit(instant(0)))).drop("_n", "_from", "_until")
    state = serving.store_snapshot(seen, "as_of", by=["as_of"])
    preferences, rankings = serving.serving_user_preference(state, by=["as_of"]), serving.serving_top_products(state, by=["as_of"])
    return preferences.select(
        "as_of", F.lit("preference").alias("answer"), F.col("user_id").alias("owner"), "rank", F.col("category_code").alias("item"), "score"
    ).unionByName(
        rankings.select("as_of", F.lit("ranking").alias("answer"), F.col("category_code").alias("owner"), "rank", F.col("product_id").alias("item"), "score")
    )


_DAILY_STATE = f"""WITH instants AS (
  SELECT CAST(unnest(generate_series(
    (SELECT date_trunc('day', min(CAST(written_at AS TIMESTAMP)) - INTERVAL {ANSWER_HOUR} HOUR - INTERVAL 1 MICROSECOND) + INTERVAL {24 + ANSWER_HOUR} HOUR FROM score_writes),
    (SELECT date_trunc('day', max(CAST(written_at AS TIMESTAMP)) - INTERVAL {ANSWER_HOUR} HOUR - INTERVAL 1 MICROSECOND) + INTERVAL {24 + ANSWER_HOUR} HOUR FROM score_writes),
    INTERVAL 1 DAY)) AS TIMESTAMP) AS as_of
),
runs AS (
  SELECT *, sum(fresh) OVER (PARTITION BY key ORDER BY written_at, write_id) AS life,
         lead(written_at) OVER (PARTITION BY key ORDER BY written_at, write_id) AS next_at
  FROM (SELECT key, member, score, write_id, CAST(written_at AS TIMESTAMP) AS written_at, CAST(written_at AS TIMESTAMP) + to_seconds(ttl_seconds) AS expiry,
               CASE WHEN CAST(written_at AS TIMESTAMP) < lag(CAST(written_at AS TIMESTAMP) + to_seconds(ttl_seconds)) OVER (PARTITION BY key ORDER BY written_at, write_id)
                    THEN 0 ELSE 1 END AS fresh
        FROM score_writes)
),
alive AS (
  SELECT as_of, key, life FROM instants JOIN runs ON written_at <= as_of AND (next_at IS NULL OR next_at > as_of) AND as_of < expiry
),
members AS (
  SELECT a.as_of, r.key, r.member, r.score, row_number() OVER (PARTITION BY a.as_of, r.key, r.member ORDER BY r.written_at DESC, r.write_id DESC) AS latest
  FROM alive a JOIN runs r ON r.key = a.key AND r.life = a.life AND r.written_at <= a.as_of
),
state AS (SELECT * FROM members WHERE latest = 1)"""

ANSWER_HISTORY_SQL = f"""{_DAILY_STATE},
p AS (SELECT as_of, regexp_extract(key, '^pref:user:(.*):[^:]*$', 1) AS owner, member AS item, CAST(sum(coalesce({_WHOLE}, 0)) AS BIGINT) AS score
      FROM state WHERE starts_with(key, 'pref:user:') AND split_part(key, ':', -1) IN ('today', 'history') GROUP BY 1, 2, 3),
c AS (SELECT as_of, regexp_extract(key, '^cat:rank:(.*):today$', 1) AS owner, member AS item, {_WHOLE} AS score,
             row_number() OVER (PARTITION BY as_of, key ORDER BY try_cast(score AS DECIMAL(38,18)) DESC, member DESC) AS rank
      FROM state WHERE starts_with(key, 'cat:rank:') AND ends_with(key, ':today'))
SELECT as_of, 'preference' AS answer, owner, CAST(rank AS INTEGER) AS rank, item, score
FROM (SELECT *, row_number() OVER (PARTITION BY as_of, owner ORDER BY score DESC, item) AS rank FROM p) WHERE rank <= 3
UNION ALL
SELECT as_of, 'ranking', owner, CAST(rank AS INTEGER), item, score FROM c WHERE rank <= 5"""


def refill_store(snapshot: DataFrame, as_of: dt.datetime, client: Callable[[], StoreClient], chunk_size: int = 10_000) -> DataFrame:
    """Send a ``store_snapshot`` to an empty key-value store; the records sent, with ``expires_at``.

    Every key gets the time to live that it had left at ``as_of``, in whole
    seconds, never less. Sent again, the records change nothing."""
    left = F.ceil(F.col("expires_at").cast("double") - F.lit(as_of.timestamp())).cast("int")
    records = snapshot.select("key", "member", F.col("score").cast("double").alias("score"), left.alias("ttl_seconds"), "expires_at")
    sent = work_dir(snapshot.sparkSession, "refill")
    export_records(records, client, chunk_size).write.parquet(sent)
    return snapshot.sparkSession.read.schema(records.schema).parquet(sent)


def store_restore(spark: SparkSession, root: str, client: Callable[[str], StoreClient] = FolderClient) -> DataFrame:
    """The store of the stock instant sent to an empty key-value store and read back:
    per key, the members sent and those that the store holds with the same score.
    Fails if one is missing."""
    server = work_dir(spark, "restored")
    sent = refill_store(serving.store_snapshot(writes(spark, root), AS_OF), AS_OF, partial(client, server))
    found = confirm_delivery(sent, read_folder(spark, server))
    return found.groupBy("key").agg(F.count("*").alias("sent"), F.count("score").alias("stored"), F.max("expires_at").alias("expires_at"))


STORE_RESTORE_SQL = f"""{sql.STORE_STATE}
SELECT key, count(*) AS sent, count(*) AS stored, max(expires_at) AS expires_at
FROM state JOIN (SELECT key, _expiry AS expires_at FROM _o WHERE _rev = 1) USING (key) GROUP BY key"""


def score_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Current preference scores of the stock owner list. The key filter
    reaches the scan, and expiry is folded only for those keys."""
    keys = serving.lookup_keys(config.LOOKUP_OWNERS)
    state = serving.store_state(writes(spark, root).where(F.col("key").isin(keys)), AS_OF)
    return serving.score_lookup(state, config.LOOKUP_OWNERS)


SCORE_LOOKUP_SQL = f"""{sql.STORE_STATE}
SELECT regexp_extract(key, '^pref:user:(.*):[^:]*$', 1) AS user_id, split_part(key, ':', -1) AS kind,
       member AS category_code, score
FROM state WHERE key IN ({", ".join("'" + k + "'" for k in serving.lookup_keys(config.LOOKUP_OWNERS))})"""
