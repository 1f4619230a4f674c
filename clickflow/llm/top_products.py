"""Exact top-k inner products with pivot-table elimination.

A block of candidates has its distances to some pivots computed once. By the
triangle inequality they bound a query's distance to each candidate from below,
hence its inner product from above. Candidates are evaluated from the highest
bound on, until the next bound is below the k-th best score found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.sources.tables import read_table

CANDIDATES_AT_ONCE = 16_384
QUERIES_AT_ONCE = 2_048
PIVOTS = 48
STEP = 512


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return np.asarray(column.combine_chunks().flatten()).reshape(rows, -1)


def best_in_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` best candidates of one block, ties to the smaller id."""
    names = ["query_id", "vec_id", "score"]
    if not queries.num_rows or not candidates.num_rows:
        return pa.table([pa.array([], pa.int64())] * 3, names)
    query_ids, ids = queries["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
    asked, held = _matrix(queries["vector"], len(query_ids)), _matrix(candidates["vector"], len(ids))
    q, c = asked.astype(float), held.astype(float)
    q_norms, c_norms = (q * q).sum(1), (c * c).sum(1)
    if np.sqrt(q_norms.max() * c_norms.max()) < 2**52:
        asked, held = q, c  # every score is exact in doubles
    pivots = c[np.linspace(0, len(ids) - 1, min(PIVOTS, len(ids))).astype(int)]
    p_norms = (pivots * pivots).sum(1)
    q_far = np.sqrt(np.maximum(q_norms[:, None] + p_norms - 2 * q @ pivots.T, 0))
    c_far = np.sqrt(np.maximum(c_norms[:, None] + p_norms - 2 * c @ pivots.T, 0)).T.copy()
    found: list[tuple[int, int, int]] = []
    for row, query in enumerate(query_ids.tolist()):
        nearest = np.zeros(len(ids))
        for far, own in zip(c_far, q_far[row]):
            np.maximum(nearest, np.abs(far - own), out=nearest)
        # The last term covers the rounding of the distances.
        bounds = (q_norms[row] + c_norms - nearest**2) / 2 + 1e-7 * (q_norms[row] + c_norms) + 1
        order = np.argsort(-bounds)
        order = order[ids[order] != query]
        best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for at in range(0, len(order), STEP):
            if len(best) == k and bounds[order[at]] < best[-1]:
                break
            own = order[at : at + STEP]
            best_ids = np.concatenate([best_ids, ids[own]])
            best = np.concatenate([best, (held[own] @ asked[row]).astype(np.int64)])
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
        found += zip([query] * len(best), best_ids.tolist(), best.tolist())
    return pa.table([pa.array(x, pa.int64()) for x in (zip(*found) if found else ([], [], []))], names)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the ``k`` best rows for each query row.

    ``vectors`` has ``vec_id`` and ``vector``, whole numbers. Queries and
    candidates meet in blocks of bounded size, so memory does not grow with
    the table. A query is no candidate of its own; rows of another length, and
    rows with a null id or vector, take no part in it. An empty table gives no
    rows. Scores must fit in 64 bits.
    """
    vectors = vectors.where("vec_id is not null and vector is not null and size(vector) > 0").select("vec_id", "vector", F.size("vector").alias("dim"), is_query.alias("is_query"))
    n, n_queries = vectors.agg(F.count("*"), F.count_if("is_query")).first()
    across, down = -(-n // CANDIDATES_AT_ONCE) or 1, -(-n_queries // QUERIES_AT_ONCE) or 1

    def block(of: int, salt: str) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(of)).cast("int")

    def each(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1)))

    candidates = vectors.select("vec_id", "vector", "dim", block(across, "candidate").alias("i"), each(down).alias("j"))
    queries = vectors.where("is_query").select("vec_id", "vector", "dim", block(down, "query").alias("j"), each(across).alias("i"))
    met = queries.groupBy("dim", "i", "j").cogroup(candidates.groupBy("dim", "i", "j"))
    found = met.applyInArrow(lambda q, c: best_in_block(q, c, k), "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches among all stored embeddings for every fiftieth of them."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = read_table(spark, root, "embeddings").where(F.coalesce(finite, F.lit(False))).select("vec_id", whole.alias("vector"))
    return top_inner_products(vectors, F.col("vec_id") % 50 == 0, 5)
