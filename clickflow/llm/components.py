"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in ``links`` (a, b).

    Each step replaces links by links to the smallest neighbour, so the table
    never grows and a few steps suffice even for long chains. The step's
    result goes to the shared checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    ordered = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = links.where("a != b").select(*ordered).distinct().checkpoint()
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(least, "a")
        small = moved.select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b")).where("a != b")
        edges = small.unionByName(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
