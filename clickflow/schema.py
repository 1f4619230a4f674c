"""Schemas of the raw, enriched and message rows."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven text fields of a raw event, in the order the decoder emits them.
RAW_FIELDS: tuple[str, ...] = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "user_id",
    "user_session",
)

# The nine columns of the event archive (raw fields plus brand and price).
ARCHIVE_FIELDS: tuple[str, ...] = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)

# Fixed schema the stream decoder applies to every message: all text.
RAW_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in RAW_FIELDS])

# Columns of an enriched (and refined) event, in output order.
ENRICHED_FIELDS: tuple[str, ...] = RAW_FIELDS + ("year", "month", "day", "event_weight")

# Records of the event topic, as a Kafka source delivers them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Writes to the serving store (one member set, whole key renewed).
SCORE_WRITE_SCHEMA = T.StructType(
    [
        T.StructField("write_id", T.LongType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("member", T.StringType(), True),
        T.StructField("score", T.StringType(), True),
        T.StructField("ttl_seconds", T.IntegerType(), True),
        T.StructField("written_at", T.TimestampType(), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
)

# The refined table: enriched fields, with the date parts as partition columns.
REFINED_SCHEMA = T.StructType(
    [T.StructField("event_time", T.TimestampType(), True)]
    + [T.StructField(name, T.StringType(), True) for name in RAW_FIELDS[1:]]
    + [T.StructField(name, T.IntegerType(), True) for name in ("event_weight", "year", "month", "day")]
)
