"""Jobs over the event archive table ``shop_events``: checks, enrichment,
refined rows, live scores, daily history and the ranking answers."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import config
from clickflow.functions import parse_event_time as parse_time
from clickflow.functions import root_category as root_of
from clickflow.functions import event_weight
from clickflow.operators import dedup, enrich, history, ingest, ranking, scores, serving
from clickflow.plans import sql
from clickflow.schema import ARCHIVE_FIELDS
from clickflow.session import use_utc, work_dir
from clickflow.sinks.export import FolderClient, ScoreStore, confirm_delivery, read_folder
from clickflow.sources.tables import read_in_parts, read_table

RUN_DATE = config.DEFAULT_RUN_DATE

Reader = Callable[[SparkSession, str, str], DataFrame]


def archive(spark: SparkSession, root: str, read: Reader = read_table) -> DataFrame:
    """The archive table with its nine columns selected by name."""
    use_utc(spark)
    return read(spark, root, "shop_events").select(*ARCHIVE_FIELDS)


def live_events(spark: SparkSession, root: str, read: Reader = read_table) -> DataFrame:
    """Archive rows with valid times, enriched: what the live scores count."""
    return enrich.enrich(ingest.valid_event_times(archive(spark, root, read)))


def refined_events(spark: SparkSession, root: str) -> DataFrame:
    """The refined rows: valid, enriched, one row per dedup key.

    Each task sorts its events to drop copies, so the archive is read in parts."""
    return dedup.deduplicate(live_events(spark, root, read_in_parts))


# ---- per-row functions -------------------------------------------------

def parse_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Raw event-time text next to its parsed UTC timestamp."""
    raw = archive(spark, root)
    return raw.select(F.col("event_time").alias("raw_time"), parse_time("event_time").alias("event_time"))


PARSE_EVENT_TIME_SQL = f"""
SELECT event_time AS raw_time, {sql.PARSED_TIME.replace('_s', "replace(event_time, ' UTC', '')")} AS event_time
FROM shop_events"""


def date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Parsed time with its UTC year, month and day."""
    raw = archive(spark, root)
    t = parse_time("event_time")
    return raw.select(
        F.col("event_time").alias("raw_time"),
        t.alias("event_time"),
        F.year(t).alias("year"),
        F.month(t).alias("month"),
        F.dayofmonth(t).alias("day"),
    )


DATE_PARTS_SQL = f"""
SELECT raw_time, event_time, CAST(year(event_time) AS INTEGER) AS year,
       CAST(month(event_time) AS INTEGER) AS month, CAST(day(event_time) AS INTEGER) AS day
FROM ({PARSE_EVENT_TIME_SQL})"""


def root_category(spark: SparkSession, root: str) -> DataFrame:
    """Raw category path next to its root category."""
    raw = archive(spark, root)
    return raw.select(F.col("category_code").alias("raw_code"), root_of("category_code").alias("category_code"))


ROOT_CATEGORY_SQL = f"SELECT category_code AS raw_code, {sql.ROOT_CATEGORY} AS category_code FROM shop_events"


def event_weights(spark: SparkSession, root: str) -> DataFrame:
    """Event type next to its weight."""
    raw = archive(spark, root)
    return raw.select("event_type", event_weight("event_type").alias("event_weight"))


EVENT_WEIGHTS_SQL = f"SELECT event_type, CAST({sql.EVENT_WEIGHT} AS INTEGER) AS event_weight FROM shop_events"


def enrich_events(spark: SparkSession, root: str) -> DataFrame:
    """Every archive row typed and weighted, none removed."""
    return enrich.enrich(archive(spark, root))


ENRICH_EVENTS_SQL = f"WITH {sql.enriched_from('shop_events')} SELECT {sql.ENRICHED_COLUMNS} FROM enriched"


# ---- archive checks ----------------------------------------------------

def archive_scan(spark: SparkSession, root: str) -> DataFrame:
    """The seven event fields of the archive, by name, unchanged."""
    return ingest.archive_fields(archive(spark, root))


ARCHIVE_SCAN_SQL = (
    "SELECT event_time, event_type, product_id, category_id, category_code, user_id, user_session FROM shop_events"
)


def drop_missing_time(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows with an event time that is neither NULL nor empty."""
    return ingest.drop_missing_time(archive(spark, root))


ALL_COLUMNS = ", ".join(ARCHIVE_FIELDS)

DROP_MISSING_TIME_SQL = f"SELECT {ALL_COLUMNS} FROM shop_events WHERE event_time IS NOT NULL AND event_time <> ''"


def valid_event_times(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows whose first 19 characters are a real date and time."""
    return ingest.valid_event_times(archive(spark, root))


VALID_EVENT_TIMES_SQL = f"SELECT {ALL_COLUMNS} FROM shop_events WHERE {sql.VALID_TIME}"


def time_parse_errors(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows with a present but invalid event time."""
    return ingest.time_parse_errors(archive(spark, root))


TIME_PARSE_ERRORS_SQL = (
    f"SELECT {ALL_COLUMNS} FROM shop_events "
    f"WHERE event_time IS NOT NULL AND event_time <> '' AND NOT {sql.VALID_TIME}"
)


def sample_hours(spark: SparkSession, root: str) -> DataFrame:
    """Valid archive rows of hours 00:00:00 - 02:59:59."""
    return ingest.sample_hours(ingest.valid_event_times(archive(spark, root)))


SAMPLE_HOURS_SQL = (
    f"SELECT {ALL_COLUMNS} FROM shop_events WHERE {sql.VALID_TIME} "
    "AND hour(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S')) < 3"
)


def ingest_progress(spark: SparkSession, root: str) -> DataFrame:
    """Replay progress per date: seen, sent and running total sent."""
    return ingest.ingest_progress(ingest.valid_event_times(archive(spark, root)))


INGEST_PROGRESS_SQL = f"""
WITH t AS (SELECT try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS ts FROM shop_events WHERE {sql.VALID_TIME}),
d AS (SELECT CAST(ts AS DATE) AS event_date, count(*) AS rows_seen, count(*) FILTER (WHERE hour(ts) < 3) AS rows_sent
      FROM t GROUP BY 1)
SELECT event_date, CAST(rows_seen AS BIGINT) AS rows_seen, CAST(rows_sent AS BIGINT) AS rows_sent,
       CAST(sum(rows_sent) OVER (ORDER BY event_date) AS BIGINT) AS total_sent
FROM d"""


def event_json_encode(spark: SparkSession, root: str) -> DataFrame:
    """Each archive row, all columns, as one JSON object of strings."""
    return ingest.encode_events(read_table(spark, root, "shop_events"))


def json_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows encoded as messages and decoded with the stream's fixed
    schema: the seven fields survive, NULL coming back as empty text."""
    messages = ingest.encode_events(read_table(spark, root, "shop_events"))
    return ingest.decode_messages(messages)


JSON_ROUND_TRIP_SQL = (
    "SELECT coalesce(event_time, '') AS event_time, coalesce(event_type, '') AS event_type, "
    "coalesce(product_id, '') AS product_id, coalesce(category_id, '') AS category_id, "
    "coalesce(category_code, '') AS category_code, coalesce(user_id, '') AS user_id, "
    "coalesce(user_session, '') AS user_session FROM shop_events"
)


# ---- refined rows and daily history -----------------------------------

def dedup_events(spark: SparkSession, root: str) -> DataFrame:
    """The refined rows."""
    return refined_events(spark, root)


DEDUP_EVENTS_SQL = f"{sql.REFINED} SELECT * FROM refined"


def trailing_days(spark: SparkSession, root: str) -> DataFrame:
    """Refined rows of the three days before the run date."""
    return history.trailing_days(refined_events(spark, root), RUN_DATE, 3)


TRAILING_DAYS_SQL = (
    f"{sql.REFINED} SELECT * FROM refined "
    "WHERE make_date(year, month, day) BETWEEN DATE '2019-11-26' AND DATE '2019-11-28'"
)


def yesterday_events(spark: SparkSession, root: str) -> DataFrame:
    """Refined rows of the day before the run date."""
    return history.yesterday_events(refined_events(spark, root), RUN_DATE)


YESTERDAY_EVENTS_SQL = f"{sql.REFINED} SELECT * FROM refined WHERE make_date(year, month, day) = DATE '2019-11-28'"


def decay_scores(spark: SparkSession, root: str) -> DataFrame:
    """Refined rows with age and decayed weight for the run date."""
    return history.decay_scores(refined_events(spark, root), RUN_DATE)


DECAY_SCORES_SQL = f"""{sql.REFINED}
SELECT user_id, event_time, product_id, event_type, category_code, event_weight,
       CAST(DATE '2019-11-29' - make_date(year, month, day) AS INTEGER) AS age,
       CAST(event_weight * (CASE DATE '2019-11-29' - make_date(year, month, day)
            WHEN 1 THEN 10 WHEN 2 THEN 7 WHEN 3 THEN 4 ELSE 0 END) AS DOUBLE) / 10.0 AS decay_score
FROM refined"""

_HISTORY_TENTHS = (
    "event_weight * (CASE DATE '2019-11-29' - make_date(year, month, day) "
    "WHEN 1 THEN 10 WHEN 2 THEN 7 WHEN 3 THEN 4 ELSE 0 END)"
)

_HISTORY_WINDOW = "make_date(year, month, day) BETWEEN DATE '2019-11-26' AND DATE '2019-11-28'"


def decayed_preferences(spark: SparkSession, root: str) -> DataFrame:
    """History preference per (user, category) for the run date."""
    return history.decayed_preferences(refined_events(spark, root), RUN_DATE)


DECAYED_PREFERENCES_SQL = f"""{sql.REFINED}
SELECT user_id, category_code, CAST(sum({_HISTORY_TENTHS}) AS DOUBLE) / 10.0 AS final_score
FROM refined WHERE {_HISTORY_WINDOW} GROUP BY user_id, category_code"""


def daily_product_scores(spark: SparkSession, root: str) -> DataFrame:
    """Yesterday's ranking for the run date."""
    return history.daily_product_scores(refined_events(spark, root), RUN_DATE)


DAILY_PRODUCT_SCORES_SQL = f"""{sql.REFINED}
SELECT category_code, product_id, CAST(sum(event_weight) AS BIGINT) AS daily_score
FROM refined WHERE make_date(year, month, day) = DATE '2019-11-28' GROUP BY category_code, product_id"""


def batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the daily job's two results, from one refined set."""
    refined = refined_events(spark, root)
    return history.batch_counts(
        history.decayed_preferences(refined, RUN_DATE), history.daily_product_scores(refined, RUN_DATE)
    )


BATCH_COUNTS_SQL = f"""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM ({DECAYED_PREFERENCES_SQL})) AS preference_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM ({DAILY_PRODUCT_SCORES_SQL})) AS product_rows"""


def backfill_history(spark: SparkSession, root: str) -> DataFrame:
    """Decayed preferences for every run date of the span in one job."""
    return history.backfill_history(refined_events(spark, root), config.BACKFILL_FIRST_RUN, config.BACKFILL_LAST_RUN)


BACKFILL_HISTORY_SQL = f"""{sql.REFINED},
fanned AS (
  SELECT make_date(year, month, day) + a.age AS run_date, user_id, category_code, event_weight * a.tenths AS t
  FROM refined, (VALUES (1, 10), (2, 7), (3, 4)) a(age, tenths)
  WHERE year IS NOT NULL
)
SELECT CAST(run_date AS DATE) AS run_date, user_id, category_code, CAST(sum(t) AS DOUBLE) / 10.0 AS final_score
FROM fanned WHERE run_date BETWEEN DATE '2019-10-01' AND DATE '2019-12-01'
GROUP BY 1, 2, 3"""


def backfill_product_scores(spark: SparkSession, root: str) -> DataFrame:
    """Yesterday rankings for every run date of the span in one job."""
    return history.backfill_product_scores(
        refined_events(spark, root), config.BACKFILL_FIRST_RUN, config.BACKFILL_LAST_RUN
    )


BACKFILL_PRODUCT_SCORES_SQL = f"""{sql.REFINED}
SELECT CAST(make_date(year, month, day) + 1 AS DATE) AS run_date, category_code, product_id,
       CAST(sum(event_weight) AS BIGINT) AS daily_score
FROM refined WHERE make_date(year, month, day) + 1 BETWEEN DATE '2019-10-01' AND DATE '2019-12-01'
GROUP BY 1, 2, 3"""


# ---- live scores and rankings -----------------------------------------

def user_category_scores(spark: SparkSession, root: str) -> DataFrame:
    """Running preference per (user, category) over all valid events."""
    return scores.user_category_scores(live_events(spark, root))


USER_CATEGORY_SCORES_SQL = f"""{sql.LIVE_EVENTS}
SELECT user_id, category_code, CAST(sum(event_weight) AS BIGINT) AS total_score, max(event_time) AS event_time
FROM enriched GROUP BY user_id, category_code"""


def product_scores(spark: SparkSession, root: str) -> DataFrame:
    """Running popularity per (category, product) over all valid events."""
    return scores.product_scores(live_events(spark, root))


PRODUCT_SCORES_SQL = f"""{sql.LIVE_EVENTS}
SELECT category_code, product_id, CAST(sum(event_weight) AS BIGINT) AS pop_score, max(event_time) AS event_time
FROM enriched GROUP BY category_code, product_id"""


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """Each category's five leading products by live score."""
    return ranking.top_products(scores.product_scores(live_events(spark, root)))


TOP_PRODUCTS_SQL = f"""
SELECT category_code, CAST(rank AS INTEGER) AS rank, product_id, score FROM (
  SELECT category_code, product_id, pop_score AS score,
         row_number() OVER (PARTITION BY category_code ORDER BY pop_score DESC, product_id DESC) AS rank
  FROM ({PRODUCT_SCORES_SQL})) WHERE rank <= 5"""


def product_rank_positions(spark: SparkSession, root: str) -> DataFrame:
    """Every product's position in its category's live ranking."""
    return ranking.product_rank_positions(scores.product_scores(live_events(spark, root)))


PRODUCT_RANK_POSITIONS_SQL = f"""
SELECT category_code, product_id, pop_score,
       CAST(row_number() OVER (PARTITION BY category_code ORDER BY pop_score DESC, product_id DESC) AS INTEGER) AS position
FROM ({PRODUCT_SCORES_SQL})"""


def active_categories(spark: SparkSession, root: str) -> DataFrame:
    """Distinct categories with a live ranking."""
    return ranking.active_categories(scores.product_scores(live_events(spark, root)))


ACTIVE_CATEGORIES_SQL = f"SELECT DISTINCT category_code FROM ({PRODUCT_SCORES_SQL})"


def list_categories(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's category list with positions, or the fallback."""
    return ranking.list_categories(ranking.active_categories(scores.product_scores(live_events(spark, root))))


LIST_CATEGORIES_SQL = f"""
WITH c AS ({ACTIVE_CATEGORIES_SQL}),
n AS (SELECT CAST(row_number() OVER (ORDER BY category_code) AS INTEGER) AS position, category_code FROM c)
SELECT * FROM n
UNION ALL
SELECT * FROM (VALUES (1, 'electronics'), (2, 'appliances')) f(position, category_code)
WHERE NOT EXISTS (SELECT 1 FROM c)"""


def ranking_arrays(spark: SparkSession, root: str) -> DataFrame:
    """One ordered (product, score) array per category."""
    return ranking.ranking_arrays(scores.product_scores(live_events(spark, root)))


def preference_maps(spark: SparkSession, root: str) -> DataFrame:
    """One category -> live score map per user."""
    return ranking.preference_maps(scores.user_category_scores(live_events(spark, root)))


def blend_preferences(spark: SparkSession, root: str) -> DataFrame:
    """History (run date) plus live preference per (user, category)."""
    return ranking.blend_preferences(live_events(spark, root), refined_events(spark, root), RUN_DATE)


BLEND_PREFERENCES_SQL = f"""
WITH h AS ({DECAYED_PREFERENCES_SQL}), l AS ({USER_CATEGORY_SCORES_SQL})
SELECT coalesce(h.user_id, l.user_id) AS user_id, coalesce(h.category_code, l.category_code) AS category_code,
       CAST(coalesce(trunc(h.final_score), 0) + coalesce(l.total_score, 0) AS BIGINT) AS score
FROM h FULL OUTER JOIN l ON h.user_id IS NOT DISTINCT FROM l.user_id AND h.category_code = l.category_code"""


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    """Each user's three preferred categories by blended score."""
    return ranking.top_categories(blend_preferences(spark, root))


TOP_CATEGORIES_SQL = f"""
SELECT user_id, CAST(rank AS INTEGER) AS rank, category_code, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, category_code ASC) AS rank
  FROM ({BLEND_PREFERENCES_SQL})) WHERE rank <= 3"""


def preference_shares(spark: SparkSession, root: str) -> DataFrame:
    """Top categories with their pie shares among positive scores."""
    return ranking.preference_shares(top_categories(spark, root))


PREFERENCE_SHARES_SQL = f"""
SELECT user_id, rank, category_code, score,
       CASE WHEN score > 0 THEN score / sum(CASE WHEN score > 0 THEN score END) OVER (PARTITION BY user_id) END AS share
FROM ({TOP_CATEGORIES_SQL})"""


def serving_records(spark: SparkSession, root: str) -> DataFrame:
    """Live and daily scores shaped as store records."""
    live = live_events(spark, root)
    refined = refined_events(spark, root)
    return serving.serving_records(
        scores.user_category_scores(live),
        scores.product_scores(live),
        history.decayed_preferences(refined, RUN_DATE),
        history.daily_product_scores(refined, RUN_DATE),
    )


SERVING_RECORDS_SQL = f"""
SELECT 'pref:user:' || user_id || ':today' AS key, category_code AS member, CAST(total_score AS DOUBLE) AS score,
       86400 AS ttl_seconds FROM ({USER_CATEGORY_SCORES_SQL}) WHERE user_id IS NOT NULL AND category_code IS NOT NULL
UNION ALL
SELECT 'cat:rank:' || category_code || ':today', product_id, CAST(pop_score AS DOUBLE), 86400
FROM ({PRODUCT_SCORES_SQL}) WHERE category_code IS NOT NULL AND product_id IS NOT NULL
UNION ALL
SELECT 'pref:user:' || user_id || ':history', category_code, final_score, 172800
FROM ({DECAYED_PREFERENCES_SQL}) WHERE user_id IS NOT NULL AND category_code IS NOT NULL
UNION ALL
SELECT 'cat:rank:' || category_code || ':yesterday', product_id, CAST(daily_score AS DOUBLE), 172800
FROM ({DAILY_PRODUCT_SCORES_SQL}) WHERE category_code IS NOT NULL AND product_id IS NOT NULL"""


def export_scores(spark: SparkSession, root: str) -> DataFrame:
    """Push the store records of the live and daily scores through a store
    client, one per task in bounded chunks, and return what the store behind it
    holds. Fails if the store lacks a record that the write log has."""
    folder = work_dir(spark, "store-export")
    store = ScoreStore(f"{folder}/log", partial(FolderClient, f"{folder}/server"), chunk_size=10_000)
    store.write(serving_records(spark, root), "export", 0)
    sent = serving.latest_writes(store.read(spark), ["key", "member"], ["score", "ttl_seconds"])
    return confirm_delivery(sent, read_folder(spark, f"{folder}/server")).select(
        "key", "member", F.col("score").cast("double").alias("score"), "ttl_seconds"
    )


# The export round trip returns exactly the records it pushed.
EXPORT_SCORES_SQL = SERVING_RECORDS_SQL
