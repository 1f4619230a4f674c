"""Near-duplicate documents by min-max hashing of their word shingles.

Each permutation of the shingle space gives two signature values, the least and
the greatest shingle under it, so half as many hashes fill a signature. Bands of
the signature name candidates; every link is confirmed on the full sets.

Work on a group of copies stays linear in its size:

1. Documents with equal sets are one class, known by its smallest id.
2. In every band bucket all members are compared with one of them, the pivot,
   and the links found are joined into components.
3. Only buckets that still span several components are compared in full, in
   blocks, and only across components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.components import connected_components
from clickflow.llm.textbytes import LOWER_VALUES, RangeHasher, blocks, mix, text_buffer, word_ranges
from clickflow.session import checkpoint_root
from clickflow.sources.tables import read_table

#: 24 bands of 4 values miss a pair at similarity 0.85 about once in 50 million.
PERMUTATIONS = 48
BAND_VALUES = 4
BANDS = 2 * PERMUTATIONS // BAND_VALUES
#: Members of a bucket compared with each other at a time.
BLOCK_MEMBERS = 512

_draw = np.random.Generator(np.random.PCG64(7))
_FACTORS = _draw.integers(1, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _draw.integers(1, 1 << 63, 8, dtype=np.uint64) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``width`` words.

    A text of fewer words has one shingle, the whole; a text without words none.
    """
    for i, j in blocks(offsets):
        at = offsets[i : j + 1]
        block = data[at[0] : at[-1]]
        starts, ends, firsts = word_ranges(block, at - at[0])
        words = RangeHasher(block, LOWER_VALUES)(starts, ends)
        joined = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for k in range(width):
            joined += words[k : k + len(joined)] * _PLACES[k]
        joined = mix(joined)
        for first, end in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
            if end - first >= width:
                own = np.sort(joined[first : end - width + 1])
                yield own[np.concatenate([[True], own[1:] != own[:-1]])]
            else:
                short = np.sum(words[first:end] * _PLACES[: end - first], dtype=np.uint64) + np.uint64(end - first)
                yield mix(np.full(min(end - first, 1), short, np.uint64))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band of the min-max signature of a set that is not empty."""
    values = np.empty((2, PERMUTATIONS), np.uint64)
    for k, factor in enumerate(_FACTORS):
        ranked = shingles * factor
        values[0, k], values[1, k] = ranked.min(), ranked.max()
    bands = values.reshape(BANDS, BAND_VALUES)
    return mix((bands * _PLACES[:BAND_VALUES]).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``bands``."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands = [], [], []
            for own in shingle_sets(*text_buffer(batch.column(1)), width):
                sizes.append(len(own))
                keys.append(hashlib.md5(own.tobytes()).digest())
                bands.append(band_keys(own) if len(own) else [])
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "bands"])

    return docs.mapInArrow(signed, "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>")


def full_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id`` and ``shingles``, its whole set."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [own.view(np.int64) for own in shingle_sets(*text_buffer(batch.column(1)), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return docs.mapInArrow(listed, "doc_id bigint, shingles array<bigint>")


def links_across(members: pa.Table, percent: int) -> pa.Table:
    """Links that join the components of a block's members, compared on full sets."""
    ids, group = members["doc_id"].to_numpy(), members["component"].to_numpy().copy()
    sets = members["shingles"].combine_chunks()
    stops = np.asarray(sets.offsets) - np.asarray(sets.offsets)[0]
    _, codes = np.unique(np.asarray(sets.flatten()), return_inverse=True)
    sizes, marked = np.diff(stops), np.zeros(codes.max() + 1, np.int64)
    names, counts = np.unique(group, return_counts=True)
    a, b = [], []
    for k in np.flatnonzero(group != names[counts.argmax()]).tolist():  # the largest component is met by all others
        if (group == group[k]).all():
            break
        own = codes[stops[k] : stops[k + 1]]
        marked[own] = 1
        shared = np.add.reduceat(marked[codes], stops[:-1])
        marked[own] = 0
        linked = (100 * shared >= percent * (sizes + sizes[k] - shared)) & (group != group[k])
        for other in np.flatnonzero(linked).tolist():
            if group[other] != group[k]:
                a.append(int(ids[k]))
                b.append(int(ids[other]))
                group[group == group[other]] = group[k]
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def in_blocks(members: DataFrame) -> DataFrame:
    """Members of split buckets, dealt to blocks in which all members of different components meet.

    Members of a bucket's largest component need no comparison with each other.
    They are cut into chunks that meet the chunks of the rest, and the chunks
    of the rest meet each other.
    """
    in_main = F.col("component") == F.col("main.component")
    main_chunks = F.ceil(F.col("main.n") / BLOCK_MEMBERS).cast("int")
    rest_chunks = F.ceil((F.col("n") - F.col("main.n")) / BLOCK_MEMBERS).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.when(in_main, main_chunks).otherwise(rest_chunks)).cast("int")

    def each(chunks: Column, of_main: bool, i: Callable[[Column], Column], j: Callable[[Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(0), chunks - 1), lambda x: F.struct(F.lit(of_main).alias("of_main"), i(x).alias("i"), j(x).alias("j")))

    rest_pairs = F.filter(each(rest_chunks, False, lambda x: F.least(own, x), lambda x: F.greatest(own, x)), lambda x: x["i"] < x["j"])
    rest = F.concat(each(main_chunks, True, lambda x: x, lambda x: own), rest_pairs)
    blocks_of = F.when(in_main, each(rest_chunks, True, lambda x: own, lambda x: x)).otherwise(rest)
    return members.select("bucket", "doc_id", "component", F.explode(blocks_of).alias("block")).select("bucket", "doc_id", "component", "block.*")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked if their sets of ``width``-word shingles share at
    least ``percent`` % of their union. ``component_id`` is the smallest id
    reachable over links, and ``kept`` marks that document. A null or empty
    text is linked with nothing. Repeated rows get a result each. Rows without
    an id are left out, and other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text")
    signed = signatures(texts, width).checkpoint()
    classes = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands"))
    members = classes.select(F.col("first").alias("doc_id"), F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("doc_id").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    members = members.join(buckets, "bucket").checkpoint()

    sets = full_sets(texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), width).dropDuplicates(["doc_id"]).checkpoint()
    of_pivot = sets.select(F.col("doc_id").alias("pivot"), F.col("shingles").alias("others"))
    shared = F.size(F.array_intersect("shingles", "others"))
    alike = 100 * shared >= percent * (F.size("shingles") + F.size("others") - shared)
    pairs = members.where("doc_id != pivot").select("doc_id", "pivot").distinct()
    links = pairs.join(sets, "doc_id").join(of_pivot, "pivot").where(alike).select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).checkpoint()
    joined = connected_components(links)

    component = F.coalesce("component", "doc_id")
    labelled = members.join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("bucket", "doc_id", "n", component.alias("component"))
    groups = labelled.groupBy("bucket", "component").agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(doc_id))").alias("members"))
    split = groups.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"), F.expr("bit_xor(members)").alias("members"), F.count("*").alias("groups"))
    # Buckets of the same members, as several bands give them, are compared once.
    split = split.where("groups > 1").groupBy("members", "n").agg(F.min(F.struct("bucket", "main")).alias("one")).select("one.*", "n")
    spread = in_blocks(labelled.drop("n").join(split, "bucket"))
    blocked = spread.join(sets, "doc_id").groupBy("bucket", "of_main", "i", "j")
    more = blocked.applyInArrow(lambda block: links_across(block, percent), "a bigint, b bigint")
    all_links = links.unionByName(more)

    of_class = classes.select("set_key", "first").join(connected_components(all_links).withColumnRenamed("id", "first"), "first", "left")
    placed = signed.join(of_class, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
    return placed.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-equal stored documents: 85 % of their three-word shingles shared."""
    return near_duplicates(read_table(spark, root, "documents"), width=3, percent=85)
