"""Jobs over the event topic's records (``event_messages``): decoding,
quarantine, the high-water mark and day closing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import enrich, gating, ingest
from clickflow.plans import sql
from clickflow.session import use_utc
from clickflow.sources.tables import read_table


def messages(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "event_messages")


def decoded_events(spark: SparkSession, root: str) -> DataFrame:
    """Every record decoded with the fixed schema and enriched, bad records
    included as rows of NULLs."""
    return enrich.enrich(ingest.decode_messages(messages(spark, root)))


def message_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every record's seven raw text fields, keyed by (partition, offset)."""
    return ingest.decode_messages(messages(spark, root), keep=("partition", "offset"))


_OBJECT = (
    "CASE WHEN coalesce(try(json_type(try_cast(try(decode(value)) AS JSON))) = 'OBJECT', false) "
    "THEN try(try_cast(try(decode(value)) AS JSON)) END"
)

_FIELDS = ", ".join(
    f"json_extract_string(_j, '$.{name}') AS {name}"
    for name in ("event_time", "event_type", "product_id", "category_id", "category_code", "user_id", "user_session")
)

DECODED_MESSAGES = f"(SELECT partition, \"offset\", {_FIELDS} FROM (SELECT *, {_OBJECT} AS _j FROM event_messages))"

MESSAGE_DECODE_SQL = f"SELECT * FROM {DECODED_MESSAGES}"


def undecodable_messages(spark: SparkSession, root: str) -> DataFrame:
    """Records whose value is not one JSON object."""
    return ingest.undecodable_messages(messages(spark, root))


UNDECODABLE_MESSAGES_SQL = (
    "SELECT partition, \"offset\", CAST(timestamp AS TIMESTAMP) AS timestamp, value FROM event_messages "
    "WHERE NOT coalesce(try(json_type(try_cast(try(decode(value)) AS JSON))) = 'OBJECT', false)"
)

DECODED_ENRICHED = f"WITH {sql.enriched_from(DECODED_MESSAGES)}"


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """Latest event time among all records."""
    return gating.high_water_mark(decoded_events(spark, root))


HIGH_WATER_MARK_SQL = f"{DECODED_ENRICHED} SELECT max(event_time) AS high_water FROM enriched"


def closed_days(spark: SparkSession, root: str) -> DataFrame:
    """The date closed by the records read as one micro-batch."""
    return gating.closed_days(gating.high_water_mark(decoded_events(spark, root)))


CLOSED_DAYS_SQL = f"""
WITH m AS ({HIGH_WATER_MARK_SQL})
SELECT CAST(high_water AS DATE) - 1 AS closed_date,
       'status/streaming_done_' || strftime(CAST(high_water AS DATE) - 1, '%Y-%m-%d') || '.done' AS marker_key
FROM m WHERE high_water IS NOT NULL AND CAST(high_water - INTERVAL 10 MINUTE AS DATE) = CAST(high_water AS DATE)"""


def closed_days_fill_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Every date from the first event date through the last closed one."""
    return gating.closed_days_fill_gaps(gating.closing_bounds(decoded_events(spark, root)))


CLOSED_DAYS_FILL_GAPS_SQL = f"""
{DECODED_ENRICHED},
b AS (SELECT min(CAST(event_time AS DATE)) AS f, CAST(max(event_time) - INTERVAL 10 MINUTE AS DATE) - 1 AS l FROM enriched),
d AS (SELECT CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS closed_date FROM b WHERE f <= l)
SELECT closed_date, 'status/streaming_done_' || strftime(closed_date, '%Y-%m-%d') || '.done' AS marker_key FROM d"""
