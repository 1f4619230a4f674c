"""Packing of tokenized documents into fixed training windows.

Best-fit decreasing: each document is first cut into full windows; what is
left of every document, longest first, goes into the tightest window that
still has room. A segment tree indexed by remaining capacity finds it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.textbytes import text_buffer
from clickflow.llm.tokens import encoder
from clickflow.sources.tables import read_table

WINDOW = 2048
END_ID = 1
#: Pieces packed against each other at a time; bounds a task's memory.
PIECES_AT_ONCE = 16_384

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


class RoomTree:
    """Open windows counted by remaining capacity, with the tightest fit in O(log window)."""

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.counts = [0] * (2 * self.size)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def _add(self, room: int, change: int) -> None:
        node = self.size + room
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, window) of the tightest window with room for ``need``."""
        node = self.size + need
        if not self.counts[node]:
            while node & 1 or not self.counts[node + 1]:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.size:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.size
        self._add(room, -1)
        return room, self.windows[room].pop()


def best_fit_decreasing(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset in it for each piece, none longer than ``window``."""
    numbers, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    rooms, opened = RoomTree(window), 0
    for k in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[k])
        if found := rooms.take(need):
            room, number = found
        else:
            room, number, opened = window, opened, opened + 1
        numbers[k], offsets[k] = number, window - room
        if room > need:
            rooms.put(room - need, number)
    return numbers, offsets


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents with their place in training windows.

    One row per piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (the
    document's ids with the end id), ``sequence_id`` and ``offset`` in it.
    Windows are filled where the documents are read, so no row is shuffled.

    A null or empty text is its end id alone. Repeated rows are packed each.
    An empty table gives no rows. Columns other than ``doc_id`` and ``text``
    are ignored. A text longer than a window fills several.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        base, waiting = TaskContext.get().partitionId() << 36, []

        def flush() -> pa.RecordBatch:
            nonlocal base
            names = ["doc_id", "start", "length", "ids", "doc_tokens"]
            columns = dict(zip(names, zip(*waiting)))
            numbers, offsets = best_fit_decreasing(np.array(columns["length"]), window)
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
            arrays = [pa.array(columns[n], t) for n, t in zip(names, types)] + [pa.array(base + numbers), pa.array(offsets)]
            base += int(numbers.max()) + 1
            waiting.clear()
            return pa.RecordBatch.from_arrays(arrays, [*names, "sequence_id", "offset"])

        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for first, last, ids, sizes in encode(*text_buffer(batch.column(1))):
                stops = np.cumsum(sizes)
                for k in range(last - first):
                    own = np.append(ids[stops[k] - sizes[k] : stops[k]], end_id).astype("<u4")
                    for start in range(0, len(own), window):
                        piece = own[start : start + window]
                        waiting.append((doc_ids[first + k], start, len(piece), piece.tobytes(), len(own)))
                        if len(waiting) == PIECES_AT_ONCE:
                            yield flush()
        if waiting:
            yield flush()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(packed, PIECE_SCHEMA)


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each stored document stands, with a checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, root, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
