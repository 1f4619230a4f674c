"""Stable shards of a table by jump consistent hashing.

A key's shard follows from the key and the number of shards alone. It is the
last bucket below that number in a random walk seeded by the key, so appending
a shard moves rows only into the new one, and only its fair share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.sources.tables import read_table

SHARDS = 16
#: A walk over n shards takes about ln(n) jumps; one of this many has a chance below 1e-100.
MOST_JUMPS = 256
#: Each shard is numbered in so many independent parts.
PARTS = 1024


def jump_shard(key: Column, shards: int) -> Column:
    """Shard of ``key`` among ``shards``, from 0. A null key has a shard as well."""

    def jump(state: Column, step: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1) / F.lit(float(1 << 31))
        onward = F.struct(state["next"].alias("at"), F.floor((state["next"] + 1) / draw).alias("next"))
        return F.when(state["next"] < shards, onward).otherwise(state)

    start = F.struct(F.lit(-1).cast("bigint").alias("at"), F.lit(0).cast("bigint").alias("next"))
    walk = F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS))), start, jump)
    done = F.when(walk["next"] >= shards, walk["at"]).otherwise(F.raise_error(F.lit("a key's walk over the shards did not end")))
    return done.cast("int")


def assign_shards(df: DataFrame, key: str, shards: int = SHARDS) -> DataFrame:
    """``df`` with ``shard``, ``slot`` (gapless from 0 in each shard) and
    ``grown_shard``, the shard once one more is appended.

    Slots follow a hash of the key, then the key, then the other columns.
    They are numbered in parts, so no task holds a whole shard. Repeated rows
    get a slot each, null keys share a shard, an empty table gives no rows,
    and columns that already have the new names are replaced.
    """
    df = df.drop("shard", "slot", "grown_shard")
    key_column = F.col(key)
    placed = df.withColumns({"shard": jump_shard(key_column, shards), "_part": F.pmod(F.xxhash64(key_column, F.lit("part")), F.lit(PARTS)).cast("int")})
    in_order = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("shard", "_part").count().select("shard", "_part", F.coalesce(F.sum("count").over(in_order), F.lit(0)).alias("_before"))
    in_part = Window.partitionBy("shard", "_part").orderBy(key_column, *[c for c in df.columns if c != key])
    # At most shards * PARTS rows of three numbers, whatever the table's size.
    numbered = placed.withColumn("_slot", F.row_number().over(in_part) - 1).join(F.broadcast(before), ["shard", "_part"])
    slot = (F.col("_slot") + F.col("_before")).cast("bigint")
    return numbered.select(*df.columns, "shard", slot.alias("slot"), jump_shard(key_column, shards + 1).alias("grown_shard"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document's size, text checksum and shard; its id alone decides the shard."""
    text = F.coalesce("text", F.lit(""))
    sized = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return assign_shards(sized, "doc_id").select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
