"""Tables stored as one Parquet dataset per name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


#: Rows that one task gets of a large table read in parts.
PART_ROWS = 500_000
#: With more parts than this, a shuffle collects all rows of a file split in memory before it writes them.
MOST_PARTS = 200


def read_in_parts(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``read_table`` for a step in which a task sorts all its rows in memory.

    A file split grows with the table, up to whole row groups, whatever their
    size. A table of more than PART_ROWS rows is therefore dealt out anew, by
    each row's place in its file: copies of a row don't all go to one task, and
    a task that is run again deals its rows out as before."""
    table = read_table(spark, root, name)
    rows = table.count()
    if rows <= PART_ROWS:
        return table
    parts = max(spark.sparkContext.defaultParallelism, min(MOST_PARTS, -(-rows // PART_ROWS)))
    place = F.hash("_metadata.file_path").cast("long") + F.col("_metadata.row_index")
    return table.withColumn("_place", place).repartition(parts, "_place").drop("_place")


def spread(df: DataFrame, parallelism: int | None = None) -> DataFrame:
    """Spread an input that arrives in fewer splits than the cluster has
    cores (one gzip file, a single Parquet row group) over all of them
    before CPU-heavy parsing. A large input already has at least that many
    splits and passes through unchanged, so this never adds a shuffle at
    scale."""
    target = parallelism or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
