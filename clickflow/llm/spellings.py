"""Spelling variants: words of a corpus that are one edit away from a much more frequent word.

Two words at one edit share at least half of the shorter one, at its start or
at its end. Words are grouped by that half and by length; a group too large for
one task is divided again in the same way. Inside a group, the sorted word list
is scanned by dynamic programming. Words next to each other share their
prefix, and so the rows of the edit matrix for it, which are computed once for
the whole range. A range whose shared prefix is more than one edit away is
skipped. The scan runs for all words of many groups at once in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.session import checkpoint_root

#: Runs of these letters are words. All of them are single bytes in Latin-1, in code-point order.
LETTERS = "A-Za-zÀ-ÿ"
LEAST_LENGTH = 7
LEAST_COUNT = 2
#: A variant's accepted form is at least so many times as frequent.
LEAST_RATIO = 10
#: Groups of more words are divided again.
GROUP_WORDS = 20_000
#: About so many words are scanned together in one task.
CELL_WORDS = 200_000


def letter_runs(docs: DataFrame, least: int = LEAST_LENGTH) -> DataFrame:
    """``doc_id`` and ``word`` of every run of at least ``least`` letters, A-Z in lower case. Null texts have none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))).alias("word"))
    return runs.select("doc_id", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("word"))


def _edges(values: np.ndarray) -> np.ndarray:
    """Starts of the runs of equal neighbours."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and place of each item where row i has ``counts[i]`` items."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)


class SortedWords:
    """Words sorted within groups, with the length of the prefix that each shares with the one before."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, groups: np.ndarray):
        self.data, self.starts, self.sizes = np.append(data, np.uint8(0)), offsets[:-1], np.diff(offsets)
        firsts = _edges(groups)
        self.ends = np.repeat(np.append(firsts[1:], len(groups)), np.diff(np.append(firsts, len(groups))))
        self.firsts = np.repeat(firsts, np.diff(np.append(firsts, len(groups))))
        shared = np.full(len(groups), -1)
        alive, depth = np.setdiff1d(np.arange(len(groups)), firsts), 0
        while len(alive):
            here, before = self.letter(alive, depth), self.letter(alive - 1, depth)
            same = (here == before) & (here > 0)
            shared[alive[~same]] = depth
            alive, depth = alive[same], depth + 1
        # Where ranges of a common prefix divide, by the length of that prefix.
        self.by_shared = np.lexsort((np.arange(len(groups)), shared))
        self.shared = shared[self.by_shared]

    def letter(self, rows: np.ndarray, at: int) -> np.ndarray:
        """Each word's byte at a place; 0 before its start and beyond its end."""
        inside = (at >= 0) & (at < self.sizes[rows])
        return np.where(inside, self.data[np.where(inside, self.starts[rows] + at, 0)], 0)

    def parts(self, low: np.ndarray, high: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ranges of words with ``depth`` letters in common, divided by their next letter: range number, start, end."""
        cuts = self.by_shared[np.searchsorted(self.shared, depth) : np.searchsorted(self.shared, depth, "right")]
        first = np.searchsorted(cuts, low, "right")
        rows, place = _spread(np.searchsorted(cuts, high) - first + 1)
        padded = np.concatenate([cuts, [0]])
        starts = np.where(place == 0, low[rows], padded[np.maximum(first[rows] + place - 1, 0)])
        return rows, starts, np.where(np.append(rows[1:] == rows[:-1], False), np.append(starts[1:], 0), high[rows])


def near_pairs(words: SortedWords, asked: np.ndarray, head: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of an asked word and a word of its group at exactly one edit.

    ``head`` is the number of first letters that a word's whole group shares.
    Only pairs that first differ before place ``stop`` are found, so that no
    two groups give the same pair.
    """
    found, depth = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], 0
    order = asked[np.argsort(head[asked], kind="stable")]
    heads, begun = head[order], 0
    # Each item is a word, a range of words with a common prefix, and the edits between
    # that prefix and the word's first depth - 1, depth and depth + 1 letters.
    word, low, high = (np.zeros(0, np.int64) for _ in range(3))
    less, even, more = (np.zeros(0, np.int8) for _ in range(3))
    while len(word) or begun < len(order):
        until = int(np.searchsorted(heads, depth, "right"))
        new = order[begun:until]
        begun = until
        word, low, high = np.concatenate([word, new]), np.concatenate([low, words.firsts[new]]), np.concatenate([high, words.ends[new]])
        ones, none = np.ones(len(new), np.int8), np.zeros(len(new), np.int8)
        less, even, more = np.concatenate([less, ones]), np.concatenate([even, none]), np.concatenate([more, ones])

        ended = words.sizes[low] == depth
        beyond = words.sizes[word] - depth
        edits = np.select([beyond == -1, beyond == 0, beyond == 1], [less, even, more], 2)
        hit = ended & (edits == 1)
        found.append((word[hit], low[hit]))
        low = low + ended
        left = low < high
        word, low, high, less, even, more = (x[left] for x in (word, low, high, less, even, more))

        rows, low, high = words.parts(low, high, depth)
        letter = words.letter(low, depth)
        word, less, even, more = word[rows], less[rows], even[rows], more[rows]
        new_less = np.minimum(less + (words.letter(word, depth - 1) != letter), even + 1)
        new_even = np.minimum(np.minimum(even + (words.letter(word, depth) != letter), more + 1), new_less + 1)
        more = np.minimum(more + (words.letter(word, depth + 1) != letter), new_even + 1).astype(np.int8)
        less, even, depth = new_less.astype(np.int8), new_even.astype(np.int8), depth + 1
        alone = (even == 0) & ((depth >= stop[word]) | (high - low == 1) & (low == word))
        kept = (np.minimum(np.minimum(less, even), more) <= 1) & ~alone
        word, low, high, less, even, more = (x[kept] for x in (word, low, high, less, even, more))
    return tuple(map(np.concatenate, zip(*found)))


def _scan_cell(table: pa.Table) -> pa.Table:
    """The near words of each word of a cell, counted, with the most frequent one."""
    table = table.sort_by([("group", "ascending"), ("letters", "ascending")]).combine_chunks()
    names = ["letters", "n_near", "near_n", "near"]
    letters = table.column("letters").combine_chunks().cast(pa.large_binary())
    groups = pc.rank(table.column("group"), tiebreaker="min").to_numpy()
    size, head, tail, n = (table.column(c).to_numpy() for c in ("size", "head", "tail", "n"))
    offsets = np.frombuffer(letters.buffers()[1], np.int64)[letters.offset : letters.offset + len(letters) + 1]
    words = SortedWords(np.frombuffer(letters.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0], groups)
    own, near = near_pairs(words, np.flatnonzero(words.sizes == size), head, np.where(tail > 0, size - tail, size + 2))
    longer = words.sizes[near] > words.sizes[own]  # longer words ask nothing themselves
    own, near = np.concatenate([own, near[longer]]), np.concatenate([near, own[longer]])
    order = np.lexsort((near, -n[near], own))  # within a group, sorted places are in letter order
    own, near = own[order], near[order]
    firsts = _edges(own)
    counts = np.diff(np.append(firsts, len(own)))
    return pa.table([letters.take(pa.array(own[firsts])).cast(pa.binary()), counts, n[near[firsts]], letters.take(pa.array(near[firsts])).cast(pa.binary())], names)


def _grouped(words: DataFrame, head: Column, tail: Column) -> DataFrame:
    """``words`` with the group of those that share ``head`` first and ``tail`` last letters."""
    ends = F.substring("letters", F.lit(1), head), F.substring("letters", F.octet_length("letters") - tail + 1, tail)
    name = F.concat(F.format_string("%d %d %d ", "size", head, tail).cast("binary"), *ends)
    return words.select("letters", "n", "size", head.alias("head"), tail.alias("tail"), name.alias("group"))


def _halved(words: DataFrame) -> DataFrame:
    """Each word in the two groups that fix the first or the second half of what its group leaves open."""
    middle = F.col("head") + F.floor((F.col("size") - F.col("head") - F.col("tail")) / 2).cast("int")
    sides = F.explode(F.array(F.struct(middle.alias("h"), F.col("tail").alias("t")), F.struct(F.col("head").alias("h"), (F.col("size") - middle).alias("t"))))
    return _grouped(words.withColumn("_side", sides), F.col("_side.h"), F.col("_side.t"))


def near_words(counts: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """For each ``word`` with words at one edit: their number ``n_near``, and the most
    frequent one ``near`` with its count ``near_n``; ties go to the first in order."""
    checkpoint_root(counts.sparkSession)
    letters = F.encode("word", "ISO-8859-1").alias("letters")
    # A pair stands in the groups of its shorter word's length.
    sizes = F.explode(F.array(F.octet_length("letters"), F.octet_length("letters") - 1)).alias("size")
    sized = counts.select(letters, "n").select("letters", "n", sizes)
    groups = _halved(sized.withColumns({"head": F.lit(0), "tail": F.lit(0)})).checkpoint()
    ready = []
    while True:
        # With one open place, a group has at most two words for each letter.
        open_places = F.max(F.col("size") - F.col("head") - F.col("tail")).alias("open")
        large = groups.groupBy("group").agg(F.count("*").alias("n"), open_places).where((F.col("n") > group_words) & (F.col("open") > 1)).select("group").checkpoint()
        if large.isEmpty():
            break
        ready.append(groups.join(large, "group", "left_anti").select(*groups.columns))
        groups = _halved(groups.join(large, "group", "left_semi").select(*groups.columns)).checkpoint()
    for part in ready:
        groups = groups.unionByName(part)
    cells = groups.count() // CELL_WORDS + 1
    cell = F.pmod(F.xxhash64("group"), F.lit(cells))
    schema = "letters binary, n_near bigint, near_n bigint, near binary"
    found = groups.groupBy(cell.alias("cell")).applyInArrow(_scan_cell, schema)
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    word = F.decode("letters", "ISO-8859-1").alias("word")
    return found.groupBy("letters").agg(F.sum("n_near").alias("n_near"), best).select(
        word, "n_near", (-F.col("best.n")).alias("near_n"), F.decode("best.near", "ISO-8859-1").alias("near")
    )


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form reached from it, for each (word, form).

    Every step doubles the distance followed, and counts grow tenfold from form
    to form, so a few steps suffice."""
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = reached.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")).checkpoint()
        reached = moved.drop("_moved")
        if moved.where("_moved").isEmpty():
            return reached


def spelling_variants(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, least_ratio: int = LEAST_RATIO, group_words: int = GROUP_WORDS) -> DataFrame:
    """Every distinct word with its accepted form, from a table of occurrences (column ``word``).

    Words have at least ``least_length`` letters of LETTERS and ``least_count``
    occurrences. A word's ``form`` is its most frequent near word (``form_n``
    occurrences), if it is at least ``least_ratio`` times as frequent, else null;
    ``root`` is where following the forms ends. ``n_near`` counts the near
    words. Null and shorter words are left out, an empty table gives no rows,
    and other columns are ignored. No word may have fewer than four letters.
    """
    checkpoint_root(words.sparkSession)
    counts = words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count).checkpoint()
    found = counts.join(near_words(counts, group_words), "word", "left")
    accepted = F.col("near_n") >= least_ratio * F.col("n")
    formed = found.select("word", F.when(accepted, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(accepted, F.col("near_n")).alias("form_n")).checkpoint()
    roots = follow_forms(formed.where(F.col("form").isNotNull()))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
