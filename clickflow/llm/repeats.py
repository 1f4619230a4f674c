"""Byte strings that documents repeat, found exactly and removed from all but the first document.

Every string of ``LENGTH`` bytes belongs to the least hash among its substrings
of ``KEY`` bytes, so equal strings meet in the same cell whatever surrounds
them. Neighbouring strings with the same owner travel as one segment.

In a cell, segments that are no plain copies are compared through the collection's
Burrows-Wheeler transform. It is built column by column: each round puts one more
symbol of every segment in front and reorders by one sequential pass. Equal
strings then lie side by side. A cell holds a bounded share of the corpus, so
its transform stays in memory and no task needs files of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.textbytes import RangeHasher, blocks, mix, text_buffer
from clickflow.sources.tables import read_table

LENGTH = 50
KEY = 20
#: Strings in a segment; a segment has this many bytes and LENGTH - 1 more.
SEGMENT_STRINGS = 47
#: Segments sorted together, unless more have one owner.
SORTED_SEGMENTS = 4096
#: Text behind one cell.
CELL_BYTES = 16 << 20
#: A filter of this many bits keeps owners with a single segment at home.
FILTER_BITS = 28
SLICE_BITS = 20

PIECES = "cell int, docs array<bigint>, starts array<bigint>, ends array<bigint>, bytes binary"


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends, owners and texts of the segments of a block."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    least, width, reach = RangeHasher(data).every(KEY), LENGTH - KEY + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:n], least[width - reach : width - reach + n])
    new = np.ones(n, bool)
    new[1:] = least[1:] != least[:-1]
    over = np.concatenate([offsets[:-1], offsets[1:][np.diff(offsets) >= LENGTH] - LENGTH + 1])
    new[over[over < n]] = True
    heads = np.flatnonzero(new)
    texts = np.searchsorted(offsets, heads, "right") - 1
    sizes, whole = np.diff(np.append(heads, n)), heads + LENGTH <= offsets[texts + 1]
    heads, texts, sizes = heads[whole], texts[whole], sizes[whole]
    parts = -(-sizes // SEGMENT_STRINGS)
    which = np.repeat(np.arange(len(heads)), parts)
    starts = heads[which] + SEGMENT_STRINGS * (np.arange(len(which)) - np.repeat(np.cumsum(parts) - parts, parts))
    ends = np.minimum(starts + SEGMENT_STRINGS, (heads + sizes)[which]) + LENGTH - 1
    return starts, ends, mix(least[starts] + np.uint64(1)), texts[which]


def _joined(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The union of ranges by document, as ranges that do not touch."""
    if not len(docs):
        return docs, starts, ends
    order = np.lexsort((starts, docs))
    docs, starts, ends = docs[order], starts[order], ends[order]
    lane = np.cumsum(np.append(0, docs[1:] != docs[:-1])) * (int(ends.max()) + 2)
    reach = np.maximum.accumulate(ends + lane)
    first = np.flatnonzero(np.append(True, (starts + lane)[1:] > reach[:-1]))
    last = np.append(first[1:], len(docs)) - 1
    return docs[first], starts[first], reach[last] - lane[last]


def _dealt(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray, cells: int) -> Iterator[tuple]:
    """Removed ranges as one row for each cell of documents."""
    cell = (mix(docs.view(np.uint64)) % np.uint64(cells)).astype(np.int64)
    order = np.argsort(cell, kind="stable")
    bounds = np.searchsorted(cell[order], np.arange(cells + 1))
    for c in np.flatnonzero(np.diff(bounds)).tolist():
        own = order[bounds[c] : bounds[c + 1]]
        yield c, docs[own], starts[own], ends[own], None


def _rows(rows: list[tuple]) -> pa.Table:
    numbers = pa.list_(pa.int64())
    kinds = [("cell", pa.int32()), ("docs", numbers), ("starts", numbers), ("ends", numbers), ("bytes", pa.binary())]
    return pa.table([pa.array([r[k] for r in rows], kind) for k, (_, kind) in enumerate(kinds)], [n for n, _ in kinds])


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    return np.asarray(column.combine_chunks().flatten())


def sorted_suffixes(symbols: np.ndarray, tails: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Places of all suffixes of the segments in ``symbols``, in order.

    Each segment ends at its tail with a 0, lower than any other symbol. After
    each round ``order`` holds the suffixes of up to so many symbols, and the
    symbols before them are the transform. Sorting it stably puts the suffixes
    that are one symbol longer in order.
    """
    first = np.zeros(len(symbols), bool)
    first[starts] = True
    order = tails
    for _ in range(int((tails - starts).max())):
        inner = order[~first[order]] - 1
        order = np.concatenate([tails, inner[np.argsort(symbols[inner], kind="stable")]])
    return order


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def first_documents(data: np.ndarray, stops: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For every string of every distinct segment, the least document that holds it.

    ``first`` has the least document of each segment ``data[stops[i]:stops[i + 1]]``.
    """
    strings = np.diff(stops) - LENGTH + 1
    found, origin = np.repeat(first, strings), np.cumsum(strings) - strings
    owners = np.empty(len(first), np.uint64)
    for i, j in blocks(stops):
        starts, _, own, which = segments(data[stops[i] : stops[j]], stops[i : j + 1] - stops[i])
        owners[i + which] = own
    codes = pd.factorize(owners)[0]
    shared = np.flatnonzero(np.bincount(codes)[codes] > 1)
    if not len(shared):
        return found
    shared = shared[np.argsort(codes[shared], kind="stable")]
    ends = np.flatnonzero(np.append(codes[shared][1:] != codes[shared][:-1], True)) + 1
    at = 0
    while at < len(shared):
        # Whole owners, in portions that fit a processor's cache.
        end = ends[min(np.searchsorted(ends, at + SORTED_SEGMENTS), len(ends) - 1)]
        part, at = shared[at:end], end
        places, least = _least_documents(data, stops[part], stops[part + 1], first[part])
        found[_spread(origin[part], strings[part])[places]] = least
    return found


def _least_documents(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the strings of some segments, counted through, and the least document with each."""
    sizes = ends - starts
    tails = np.cumsum(sizes + 1) - 1
    heads = tails - sizes
    symbols = np.zeros(tails[-1] + 1, np.uint8)
    symbols[_spread(heads, sizes)] = data[_spread(starts, sizes)] + 1  # no byte of UTF-8 is 255
    order = sorted_suffixes(symbols, tails.astype(np.int32), heads)
    segment = np.searchsorted(tails, order)
    long = order + LENGTH <= tails[segment]
    order, segment = order[long], segment[long]
    new = np.ones(len(order), bool)
    texts = np.lib.stride_tricks.sliding_window_view(symbols, LENGTH)
    for at in range(1, len(order), 1 << 16):
        own = texts[order[at - 1 : at + (1 << 16)]]
        new[at : at + len(own) - 1] = (own[1:] != own[:-1]).any(1)
    groups = np.flatnonzero(new)
    least = np.minimum.reduceat(first[segment], groups)
    strings = sizes - LENGTH + 1
    places = (np.cumsum(strings) - strings)[segment] + order - heads[segment]
    return places, np.repeat(least, np.diff(np.append(groups, len(order))))


def repeated_in_cell(cell: pa.Table, cells: int) -> pa.Table:
    """The cell's removed ranges, dealt to the cells of their documents."""
    sent = cell.filter(cell["bytes"].is_valid())
    kept = cell.filter(cell["bytes"].is_null())
    if not sent.num_rows:
        return kept
    docs, starts, ends = (_numbers(sent[c]) for c in ("docs", "starts", "ends"))
    data = np.frombuffer(b"".join(sent["bytes"].to_pylist()), np.uint8)
    stops = np.concatenate([[0], np.cumsum(ends - starts)])
    hashes = np.concatenate([RangeHasher(data[stops[i] : stops[j]])(stops[i:j] - stops[i], stops[i + 1 : j + 1] - stops[i]) for i, j in blocks(stops)])
    which, distinct = pd.factorize(hashes)
    first = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(first, which, docs)
    example = np.zeros(len(distinct), np.int64)
    example[which] = np.arange(len(which))
    sizes = (ends - starts)[example]
    least = first_documents(data[_spread(stops[example], sizes)], np.concatenate([[0], np.cumsum(sizes)]), first)

    strings = ends - starts - LENGTH + 1
    origin = np.cumsum(sizes - LENGTH + 1) - (sizes - LENGTH + 1)
    owner = np.repeat(np.arange(len(docs)), strings)
    again = np.flatnonzero(least[_spread(origin[which], strings)] < docs[owner])
    owner, at = owner[again], _spread(starts, strings)[again]
    return pa.concat_tables([kept, _rows(list(_dealt(*_joined(docs[owner], at, at + LENGTH), cells)))])


def _distinct_segments(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray):
    """Segments of a block, each with the least document of the block that holds the same one."""
    starts, ends, owners, texts = segments(data, offsets)
    which, distinct = pd.factorize(RangeHasher(data)(starts, ends))
    first = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(first, which, ids[texts])
    return starts, ends, owners, texts, which, first[which]


def shared_owners(texts: DataFrame) -> np.ndarray:
    """A bit for each hash of an owner, set if several different segments may have it."""

    def noted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, (data, offsets) = batch.column(0).to_numpy(), text_buffer(batch.column(1))
            for i, j in blocks(offsets):
                at = offsets[i : j + 1]
                _, _, owners, _, which, _ = _distinct_segments(data[at[0] : at[-1]], at - at[0], ids[i:j])
                one = np.zeros(which.max() + 1 if len(which) else 0, np.uint64)
                one[which] = owners
                places = np.sort((one >> np.uint64(64 - FILTER_BITS)).astype(np.uint32))
                bounds = np.searchsorted(places, np.arange((1 << (FILTER_BITS - SLICE_BITS)) + 1) << SLICE_BITS)
                parts = [places[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["slice", "places"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, seen = None, np.zeros(1 << SLICE_BITS, np.uint8)

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([np.packbits(seen > 1).tobytes()], pa.binary())], ["slice", "bits"])

        for batch in batches:
            for row, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                if row != number:
                    if number is not None:
                        yield packed()
                    number, seen = row, np.zeros(1 << SLICE_BITS, np.uint8)
                places = np.frombuffer(part.as_buffer(), np.uint32) & np.uint32((1 << SLICE_BITS) - 1)
                again = places[1:][places[1:] == places[:-1]]
                seen[places] = np.minimum(seen[places] + 1, 2)
                seen[again] = 2
        if number is not None:
            yield packed()

    slices = texts.mapInArrow(noted, "slice int, places binary").repartition("slice").sortWithinPartitions("slice").mapInArrow(counted, "slice int, bits binary")
    bits = np.zeros((1 << (FILTER_BITS - SLICE_BITS), 1 << (SLICE_BITS - 3)), np.uint8)
    for row in slices.collect():  # 2 ** FILTER_BITS bits, whatever the corpus
        bits[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``starts`` and ``ends`` of the bytes that repeat an earlier document."""
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("bigint"), "text")
    cells = int((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // CELL_BYTES) + 1
    bits = shared_owners(texts)

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, (data, offsets) = batch.column(0).to_numpy(), text_buffer(batch.column(1))
            for i, j in blocks(offsets):
                at = offsets[i : j + 1]
                own = data[at[0] : at[-1]]
                starts, ends, owners, texts, _, first = _distinct_segments(own, at - at[0], ids[i:j])
                segment_docs, origin = ids[i:j][texts], (at - at[0])[texts]
                copied = segment_docs > first
                rows = list(_dealt(*_joined(segment_docs[copied], (starts - origin)[copied], (ends - origin)[copied]), cells))
                place = (owners >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                asked = np.flatnonzero(~copied & ((bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 > 0))
                cell = (owners[asked] % np.uint64(cells)).astype(np.int64)
                asked = asked[np.argsort(cell, kind="stable")]
                bounds = np.concatenate([[0], np.cumsum(np.bincount(cell, minlength=cells))])
                for c in np.flatnonzero(np.diff(bounds)).tolist():
                    part = asked[bounds[c] : bounds[c + 1]]
                    text = own[_spread(starts[part], (ends - starts)[part])].tobytes()
                    rows.append((c, segment_docs[part], (starts - origin)[part], (ends - origin)[part], text))
                yield from _rows(rows).to_batches()

    def united(cell: pa.Table) -> pa.Table:
        docs, starts, ends = _joined(*(_numbers(cell[c]) for c in ("docs", "starts", "ends")))
        bounds = np.append(np.flatnonzero(np.append(True, docs[1:] != docs[:-1])), len(docs)).astype(np.int32)
        return pa.table([pa.array(docs[bounds[:-1]]), pa.ListArray.from_arrays(bounds, pa.array(starts)), pa.ListArray.from_arrays(bounds, pa.array(ends))], ["doc_id", "starts", "ends"])

    found = texts.mapInArrow(sent, PIECES).groupBy("cell").applyInArrow(lambda cell: repeated_in_cell(cell, cells), PIECES)
    return found.groupBy("cell").applyInArrow(united, "doc_id bigint, starts array<bigint>, ends array<bigint>")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``starts`` and ``ends`` of the removed byte ranges, and ``kept``, the other bytes.

    A byte goes if a string of LENGTH bytes over it also stands in a document
    with a smaller id. Strings are judged on the texts as they are, before any
    removal. Null and empty texts keep nothing and lose nothing, rows without
    an id lose nothing, and repeated rows get equal results; an id must not
    have two texts. Other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            kept = []
            for k, (starts, ends) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())):
                text = data[offsets[k] : offsets[k + 1]]
                kept.append(b"".join(text[a:b].tobytes() for a, b in zip([0, *ends], [*starts, len(text)])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(offsets)), batch.column(2), batch.column(3), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "starts", "ends", "kept"])

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    none = F.array().cast("array<bigint>")
    ranged = texts.join(repeated_ranges(docs), "doc_id", "left").select("doc_id", "text", F.coalesce("starts", none).alias("starts"), F.coalesce("ends", none).alias("ends"))
    return ranged.mapInArrow(cut, "doc_id bigint, n_bytes bigint, starts array<bigint>, ends array<bigint>, kept binary")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What each stored document keeps once bytes repeated from earlier ones are gone."""
    found = without_repeats(read_table(spark, root, "documents"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("starts").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
