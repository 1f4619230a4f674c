"""Score changelog keyed by streaming query and micro-batch, and its latest-version fold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_changelog(batch: DataFrame, path: str, batch_id: int, writer: str = "batch") -> None:
    """Write a micro-batch's emitted totals into the partition of its query (``writer``)
    and ``batch_id``; a replayed batch overwrites its own partition only."""
    (
        batch.withColumns({"written_at": F.current_timestamp(), "writer": F.lit(writer), "batch_id": F.lit(batch_id).cast("bigint")})
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("writer", "batch_id")
        .parquet(path)
    )


def fold_changelog(changelog: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Latest version of each key: the row written last. Rows are totals, so the
    fold takes the last one and never sums them. A query that takes over from
    another one counts its batches anew, so their time decides, not their number."""
    latest = F.max(F.struct("written_at", "batch_id", *values)).alias("_v")
    return changelog.groupBy(*keys).agg(latest).select(*keys, *[F.col("_v").getField(v).alias(v) for v in values])
