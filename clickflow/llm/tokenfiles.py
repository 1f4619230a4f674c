"""Token-id files: documents in id order, as Simple-8b words.

A file is a Parquet dataset whose rows are runs of documents. The ids of a run
are coded in blocks of ``BLOCK_IDS`` ids, each starting on a word of its own:

- A word has a selector in its top 4 bits and values in the other 60.
  Selectors 1 to 14 hold ``COUNTS[selector]`` values of 60 // count bits,
  lowest first.
- Selector 15 is the escape: it holds the bits above the 60th of the value
  before it and no value itself.
- ``block_words`` has the number of words of each block, so blocks can be
  found and decoded on their own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.textbytes import text_buffer
from clickflow.llm.tokens import encoder
from clickflow.session import work_dir
from clickflow.sources.tables import read_table

END_ID = 0
BLOCK_IDS = 1024
#: Values per word by selector; 0 is unused and 15 the escape.
COUNTS = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0])
BITS = np.array([0, *(60 // COUNTS[1:15]), 0])

FILE_SCHEMA = "part int, run_start bigint, doc_ids array<bigint>, doc_tokens array<bigint>, n_ids bigint, block_words array<int>, words binary"


def encode_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words, words per block) of unsigned ids below 2**64.

    All blocks are coded side by side: each step adds one word to every
    unfinished block.
    """
    ids = np.asarray(ids, np.uint64)
    low, high = ids & np.uint64((1 << 60) - 1), ids >> np.uint64(60)
    n, steps = len(ids), np.arange(len(ids))
    ends = np.minimum((steps // BLOCK_IDS + 1) * BLOCK_IDS, n)
    selector = np.full(n, 14)
    for s in range(13, 0, -1):
        too_wide = np.where((low >> np.uint64(BITS[s]) != 0) | (high != 0), steps, n)
        clear_to = np.minimum(np.minimum.accumulate(too_wide[::-1])[::-1], ends)
        selector[clear_to - steps >= COUNTS[s]] = s
    at, block = np.arange(0, n, BLOCK_IDS), np.arange(-(-n // BLOCK_IDS))
    taken, owners = [], []
    while len(at):
        taken.append(at)
        owners.append(block)
        at = at + COUNTS[selector[at]]
        going = at < np.minimum((block + 1) * BLOCK_IDS, n)
        at, block = at[going], block[going]
    if not taken:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32)
    heads = np.sort(np.concatenate(taken))
    chosen = selector[heads]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in range(1, 15):
        own = np.flatnonzero(chosen == s)
        for k in range(COUNTS[s] if len(own) else 0):
            words[own] |= low[heads[own] + k] << np.uint64(k * BITS[s])
    per_block = np.bincount(heads // BLOCK_IDS)
    escaped = np.flatnonzero(high[heads])
    if len(escaped):
        words = np.insert(words, escaped + 1, (np.uint64(15) << np.uint64(60)) | high[heads[escaped]])
        per_block = per_block + np.bincount(heads[escaped] // BLOCK_IDS, minlength=len(per_block))
    return words, per_block.astype(np.int32)


def decode_ids(words: np.ndarray) -> np.ndarray:
    """The ids of whole words, all at once; also of any run of blocks."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    stops = np.cumsum(COUNTS[chosen])
    ids = np.zeros(stops[-1] if len(stops) else 0, np.uint64)
    for s in range(1, 15):
        own = np.flatnonzero(chosen == s)
        for k in range(COUNTS[s] if len(own) else 0):
            ids[stops[own] - COUNTS[s] + k] = (words[own] >> np.uint64(k * BITS[s])) & np.uint64((1 << int(BITS[s])) - 1)
    own = np.flatnonzero(chosen == 15)
    ids[stops[own] - 1] |= (words[own] & np.uint64(15)) << np.uint64(60)
    return ids


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID) -> None:
    """Write every document's ids and ``end_id`` under ``folder``, in ascending ``doc_id`` order.

    A null or empty text is its end id alone, null ids come first, repeated
    rows are written each, and columns other than ``doc_id`` and ``text`` are
    ignored. An empty table gives files without rows.
    """

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, start = encoder(tokenizer_path).encode, TaskContext.get().partitionId(), 0
        for batch in batches:
            doc_ids = batch.column(0)
            for first, last, ids, sizes in encode(*text_buffer(batch.column(1))):
                all_ids = np.insert(ids, np.cumsum(sizes), end_id)
                words, per_block = encode_ids(all_ids)
                columns = [[part], [start], [doc_ids.slice(first, last - first).to_pylist()], [sizes + 1], [len(all_ids)], [per_block], [words.astype("<u8").tobytes()]]
                types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.list_(pa.int32()), pa.binary()]
                names = ["part", "run_start", "doc_ids", "doc_tokens", "n_ids", "block_words", "words"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
                start += len(all_ids)

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(coded, FILE_SCHEMA).write.option("compression", "zstd").parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids before it in all
    files), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    runs = spark.read.schema(FILE_SCHEMA).parquet(folder)
    in_order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = runs.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(in_order), F.lit(0)).alias("part_start"))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_ids(np.frombuffer(row["words"], "<u8")).astype("<u4")
                sizes = np.array(row["doc_tokens"], np.int64)
                stops = np.cumsum(sizes)
                raw = [ids[a:b].tobytes() for a, b in zip((stops - sizes).tolist(), stops.tolist())]
                arrays = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + stops - sizes), pa.array(sizes), pa.array(raw, pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "n_tokens", "ids"])

    # Two numbers per task that wrote the files, whatever their size.
    placed = runs.join(F.broadcast(parts), "part")
    start = F.col("part_start") + F.col("run_start")
    return placed.select("doc_ids", "doc_tokens", "words", start.alias("start")).mapInArrow(decoded, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the stored documents as token files and list what the files hold."""
    folder = work_dir(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
