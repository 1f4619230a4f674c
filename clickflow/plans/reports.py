"""Reports over the event archive, the event topic and the store's write log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions import is_json_object
from clickflow.operators import enrich, gating, ingest, ranking, reports, scores, serving
from clickflow.plans import events, messages, sql, store
from clickflow.session import checkpoint_root, work_dir
from clickflow.sinks.markers import write_day_markers


def ranking_trends(spark: SparkSession, root: str) -> DataFrame:
    """Each day's five leading products per category and their positions the day before."""
    return reports.ranking_trends(events.live_events(spark, root))


RANKING_TRENDS_SQL = f"""{sql.LIVE_EVENTS},
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY event_date, category_code ORDER BY score DESC, product_id DESC) AS INTEGER) AS rank
  FROM (SELECT CAST(event_time AS DATE) AS event_date, category_code, product_id, CAST(sum(event_weight) AS BIGINT) AS score
        FROM enriched WHERE event_time IS NOT NULL GROUP BY 1, 2, 3)
)
SELECT r.event_date, r.category_code, r.rank, r.product_id, r.score, p.rank AS previous_rank
FROM ranked r LEFT JOIN ranked p
  ON p.event_date = r.event_date - 1 AND p.category_code = r.category_code AND p.product_id = r.product_id
WHERE r.rank <= 5"""


def purchase_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Viewers, carters and buyers of each category."""
    return reports.purchase_funnel(events.live_events(spark, root))


PURCHASE_FUNNEL_SQL = f"""{sql.LIVE_EVENTS},
timed AS (SELECT * FROM enriched WHERE event_time IS NOT NULL),
viewed AS (SELECT category_code, user_id, min(event_time) AS t FROM timed WHERE event_type = 'view' GROUP BY 1, 2),
carted AS (SELECT e.category_code, e.user_id, min(e.event_time) AS t FROM timed e JOIN viewed v USING (category_code, user_id)
           WHERE e.event_type = 'cart' AND e.event_time >= v.t GROUP BY 1, 2),
bought AS (SELECT DISTINCT e.category_code, e.user_id FROM timed e JOIN carted c USING (category_code, user_id)
           WHERE e.event_type = 'purchase' AND e.event_time >= c.t)
SELECT category_code,
       (SELECT count(*) FROM viewed v WHERE v.category_code = c.category_code) AS viewers,
       (SELECT count(*) FROM carted v WHERE v.category_code = c.category_code) AS carters,
       (SELECT count(*) FROM bought v WHERE v.category_code = c.category_code) AS buyers
FROM (SELECT DISTINCT category_code FROM timed) c"""


def topic_monitoring(spark: SparkSession, root: str) -> DataFrame:
    """The topic's records per arrival date, with undecodable and late ones."""
    records = messages.messages(spark, root).withColumn("decodable", is_json_object("value"))
    keep = ("timestamp", "decodable")
    decoded = ingest.decode_messages(records.select("value", *keep), keep=keep)
    return reports.topic_monitoring(enrich.enrich(decoded, keep=keep))


TOPIC_MONITORING_SQL = f"""{messages.DECODED_ENRICHED.replace(
    "_t AS event_time,", 'partition, "offset", _t AS event_time,')},
arrived AS (
  SELECT CAST(m.timestamp AS TIMESTAMP) AS arrival, e.event_time, u."offset" IS NOT NULL AS undecodable
  FROM event_messages m JOIN enriched e USING (partition, "offset")
  LEFT JOIN ({messages.UNDECODABLE_MESSAGES_SQL}) u USING (partition, "offset")
),
judged AS (
  SELECT *, max(event_time) OVER (ORDER BY arrival RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS earlier
  FROM arrived
),
days AS (
  SELECT CAST(arrival AS DATE) AS arrival_date, count(*) AS records, count(*) FILTER (undecodable) AS undecodable,
         count(*) FILTER (event_time < earlier - INTERVAL 10 MINUTE) AS late, max(event_time) AS latest
  FROM judged GROUP BY 1
)
SELECT arrival_date, records, undecodable, late, max(latest) OVER (ORDER BY arrival_date) AS high_water FROM days"""


def store_key_lapses(spark: SparkSession, root: str) -> DataFrame:
    """Every write that found its key lapsed and restarted it empty."""
    return serving.key_lapses(store.writes(spark, root))


STORE_KEY_LAPSES_SQL = """
SELECT write_id, key, expiry AS lapsed_at, written AS restarted_at
FROM (SELECT write_id, key, CAST(written_at AS TIMESTAMP) AS written,
             lag(CAST(written_at AS TIMESTAMP) + to_seconds(ttl_seconds)) OVER (PARTITION BY key ORDER BY written_at, write_id) AS expiry
      FROM score_writes)
WHERE written >= expiry"""


def sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue per category with totals. Purchases without a usable price also go to a table of their own."""
    checkpoint_root(spark)
    valid = ingest.valid_event_times(events.archive(spark, root))
    purchases = reports.distinct_purchases(enrich.enrich(valid, keep=("price",))).checkpoint()
    purchases.where("price IS NULL").write.parquet(work_dir(spark, "unpriced-purchases"))
    return reports.sales_report(purchases)


SALES_REPORT_SQL = f"""{sql.LIVE_EVENTS.replace("SELECT _t AS event_time,", "SELECT price, _t AS event_time,")},
once AS (
  SELECT CAST(event_time AS DATE) AS event_date, category_code,
         CASE WHEN regexp_full_match(price, '[0-9]+(\\.[0-9]+)?') THEN CAST(price AS DECIMAL(30,6)) END AS price
  FROM enriched WHERE event_type = 'purchase' AND event_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, event_time, product_id ORDER BY category_code, price NULLS FIRST) = 1
)
SELECT event_date, category_code, count(*) AS purchases, count(*) FILTER (price IS NULL) AS unpriced, CAST(coalesce(sum(price), 0) AS DOUBLE) AS revenue
FROM once GROUP BY ROLLUP (event_date, category_code) HAVING count(*) > 0"""


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """The leading unbought products of each user's three favourite categories."""
    live = events.live_events(spark, root)
    favourites = ranking.top_k(scores.user_category_scores(live), ["user_id"], [F.desc("total_score"), F.asc("category_code")], 3, "category_rank")
    products = scores.product_scores(live).withColumnRenamed("pop_score", "score")
    return reports.product_recommendations(favourites, products, live.where("event_type = 'purchase'").select("user_id", "product_id"))


PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH f AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY total_score DESC, category_code) AS category_rank
           FROM ({events.USER_CATEGORY_SCORES_SQL}) QUALIFY category_rank <= 3),
b AS ({sql.LIVE_EVENTS} SELECT DISTINCT user_id, product_id FROM enriched WHERE event_type = 'purchase')
SELECT f.user_id, CAST(category_rank AS INTEGER) AS category_rank,
       CAST(row_number() OVER (PARTITION BY f.user_id, category_rank ORDER BY pop_score DESC, p.product_id DESC) AS INTEGER) AS product_rank,
       f.category_code, p.product_id, p.pop_score AS score
FROM f JOIN ({events.PRODUCT_SCORES_SQL}) p USING (category_code)
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.user_id = f.user_id AND b.product_id = p.product_id)
QUALIFY product_rank <= 5"""


def day_completeness(spark: SparkSession, root: str) -> DataFrame:
    """When every topic partition had passed each date, and the records missed; one marker is written per closed date."""
    checkpoint_root(spark)
    keep = ("partition", "timestamp")
    records = enrich.enrich(ingest.decode_messages(messages.messages(spark, root), keep=keep), keep=keep)
    found = gating.day_completeness(records).checkpoint()
    write_day_markers(found.where("closed_at IS NOT NULL").select(F.col("event_date").alias("closed_date")), work_dir(spark, "closed-days"))
    return found.select("event_date", "closed_at", "records", "missed")


DAY_COMPLETENESS_SQL = f"""{messages.DECODED_ENRICHED.replace("_t AS event_time,", "partition, timestamp, _t AS event_time,").replace(
    'SELECT partition, "offset",', 'SELECT timestamp, partition, "offset",')},
r AS (SELECT partition, CAST(timestamp AS TIMESTAMP) AS arrival, event_time, CAST(event_time AS DATE) AS event_date FROM enriched),
d AS (SELECT event_date, count(*) AS records FROM r WHERE event_date IS NOT NULL GROUP BY 1),
p AS (SELECT d.event_date, q.partition, (SELECT min(arrival) FROM r WHERE r.partition = q.partition AND r.event_time >= d.event_date + INTERVAL '1 day 10 minutes') AS passed_at
      FROM d, (SELECT DISTINCT partition FROM event_messages) q),
c AS (SELECT event_date, CASE WHEN count(passed_at) = count(*) THEN max(passed_at) END AS closed_at FROM p GROUP BY 1)
SELECT event_date, closed_at, records, (SELECT count(*) FROM r WHERE r.event_date = c.event_date AND arrival > closed_at) AS missed
FROM c JOIN d USING (event_date)"""
