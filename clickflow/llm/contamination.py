"""Benchmark questions in training documents, also with other numbers, names or units.

Texts become templates: numbers, units and names give way to typed placeholders.
Windows of template words are matched by a hash join. A match is believed where
the values behind the placeholders correspond: one value of the question always
stands for one value of the document. Whether a word is a name shows in its
case only, so windows are matched with names as plain words too, in any case.
Word for word, a long run is enough, or the whole of a short question.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.textbytes import LOWER_VALUES, RangeHasher, blocks, mix, run_ranges, text_buffer
from clickflow.sources.tables import read_table

WINDOW = 8
#: Words of a window that are no placeholder.
LEAST_WORDS = 4
#: Share of a question's windows that a document must hold.
COVERAGE = 0.5
#: Words in a row that count as found whatever their share of the question; a shorter question must stand there whole.
VERBATIM = 16
#: Forms of a window: names as placeholders, names as words; EXACT + n is n words as they are.
RENAMED, NAMED, EXACT = 0, 1, 1
#: Bits of the filter that keeps unrelated windows out of the join.
FILTER_BITS = 1 << 20

#: Units of measure and money that follow a number.
UNITS = """mm cm m km in ft yd mi inches feet yards miles meters metres kilometers kilometres mg g kg t lb lbs oz
grams kilograms pounds ounces tons ml cl l liters litres gallons cups ms s sec min h hr hrs seconds minutes hours days
weeks months years kmh mph percent cents dollars euros pounds usd eur gbp degrees""".split()

NUMBER, UNIT, NAME = np.uint64(1), np.uint64(2), np.uint64(3)

_codes = np.arange(256)
_DIGIT = (_codes >= 48) & (_codes < 58)
_UPPER = (_codes >= 65) & (_codes < 91)
_LOWER = (_codes >= 97) & (_codes < 123)
_WORD = _DIGIT | _UPPER | _LOWER | (_codes >= 128)
_POINT = np.isin(_codes, list(b".,"))
_STOP = np.isin(_codes, list(b".!?:\n"))
_PLACES = np.random.Generator(np.random.PCG64(3)).integers(1, 1 << 63, VERBATIM, dtype=np.uint64) | np.uint64(1)


def _unit_hashes() -> np.ndarray:
    data, offsets = text_buffer(pa.array(UNITS))
    return RangeHasher(data, LOWER_VALUES)(offsets[:-1], offsets[1:])


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, a number with its points being one; and each text's first word."""
    digit = _DIGIT[data]
    held = _WORD[data]
    joined = np.zeros(len(data), bool)
    joined[1:-1] = _POINT[data[1:-1]] & digit[:-2] & digit[2:]
    filled = np.diff(offsets) > 0
    joined[offsets[1:][filled] - 1] = joined[offsets[:-1][filled]] = False  # a digit of another text joins nothing
    return run_ranges(held | joined, offsets)


def templates(data: np.ndarray, offsets: np.ndarray, small: np.ndarray, small_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word of a block its hash and its kind (0, NUMBER, UNIT or NAME); and each text's first word.

    ``small`` holds the same texts in lower case, which keeps their words but
    not always their bytes. A name has a capital first and small letters after
    it, so words written in capitals throughout are plain words.
    """
    starts, ends, firsts = _words(data, offsets)
    words = RangeHasher(small, LOWER_VALUES)(*_words(small, small_offsets)[:2])
    kinds = np.zeros(len(words), np.uint64)
    if len(words):
        stops = np.concatenate([[0], np.cumsum(_STOP[data])])
        opens = np.ones(len(words), bool)  # the first word of a text or sentence is no name for its capital
        opens[1:] = stops[starts[1:]] > stops[ends[:-1]]
        opens[firsts[:-1][firsts[:-1] < len(words)]] = True
        letters = np.concatenate([[0], np.cumsum(_LOWER[data])])
        kinds[_UPPER[data[starts]] & (letters[ends] > letters[starts]) & ~opens] = NAME
        numbers = np.concatenate([[0], np.cumsum(_DIGIT[data])])
        has_digit = numbers[ends] > numbers[starts]
        kinds[has_digit] = NUMBER
        after = np.concatenate([[False], has_digit[:-1]])
        after[firsts[:-1][firsts[:-1] < len(words)]] = False
        kinds[after & ~has_digit & np.isin(words, _unit_hashes())] = UNIT
    return words, kinds, firsts


def _filter_bits(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each window's two places in the filter."""
    return (windows & np.uint64(FILTER_BITS - 1)).astype(np.int64), (windows >> np.uint64(32) & np.uint64(FILTER_BITS - 1)).astype(np.int64)


def template_windows(df: DataFrame, key: str, passing: np.ndarray | None = None, lengths: frozenset[int] = frozenset()) -> DataFrame:
    """Windows of the texts: ``key``, ``form``, ``place``, ``window`` (hash), ``slots``
    (the value behind each placeholder, 0 for words) and ``n_windows`` of the text in this form.

    ``passing`` is a filter of FILTER_BITS bits; other windows are left out. With
    it, exact windows have each of ``lengths``; without, VERBATIM words or the whole text.
    """

    def windowed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            small, small_offsets = text_buffer(batch.column(2))
            for i, j in blocks(offsets):
                at, small_at = offsets[i : j + 1], small_offsets[i : j + 1]
                words, kinds, firsts = templates(data[at[0] : at[-1]], at - at[0], small[small_at[0] : small_at[-1]], small_at - small_at[0])
                n, sizes = len(words), np.diff(firsts)
                owner = np.repeat(np.arange(j - i), sizes)
                left = firsts[owner + 1] - np.arange(n)  # words from here to the end of the text
                beyond = np.zeros(VERBATIM, np.uint64)

                def windows(form: int, joined: np.ndarray, good: np.ndarray, kinds: np.ndarray | None = None) -> list[np.ndarray]:
                    rows = np.flatnonzero(good)
                    found = mix(joined[rows] + np.uint64(form))
                    if passing is not None:
                        one, two = _filter_bits(found)
                        kept = passing[one] & passing[two]
                        rows, found = rows[kept], found[kept]
                    slots = np.zeros((len(rows), WINDOW), np.int64)
                    if kinds is not None:
                        slots = np.where(kinds > 0, words, np.uint64(0)).view(np.int64)[rows[:, None] + np.arange(WINDOW)]
                    totals = np.bincount(owner[rows], minlength=j - i)
                    return [i + owner[rows], np.full(len(rows), form), rows - firsts[owner[rows]], found.view(np.int64), slots.ravel(), totals[owner[rows]]]

                parts = []
                for form, held in ((RENAMED, kinds), (NAMED, np.where(kinds == NAME, np.uint64(0), kinds))):
                    shown = np.concatenate([np.where(held > 0, held, words), beyond])
                    plain = np.concatenate([[0], np.cumsum(np.concatenate([held == 0, beyond > 0]))])
                    joined = sum(shown[k : k + n] * _PLACES[k] for k in range(WINDOW))
                    parts.append(windows(form, joined, (left >= WINDOW) & (plain[WINDOW : WINDOW + n] - plain[:n] >= LEAST_WORDS), held))
                shown, joined = np.concatenate([words, beyond]), np.zeros(n, np.uint64)
                for length in range(1, VERBATIM + 1):
                    joined += shown[length - 1 : length - 1 + n] * _PLACES[length - 1]
                    if passing is None:
                        parts.append(windows(EXACT + length, joined, (left >= length) & (np.minimum(sizes, VERBATIM)[owner] == length)))
                    elif length in lengths:
                        parts.append(windows(EXACT + length, joined, left >= length))
                owners, forms, places, found, slots, totals = map(np.concatenate, zip(*parts))
                slots = pa.ListArray.from_arrays(np.arange(len(owners) + 1, dtype=np.int32) * WINDOW, pa.array(slots))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owners)), pa.array(forms, pa.int32()), pa.array(places, pa.int64()), pa.array(found), slots, pa.array(totals, pa.int64())],
                    ["key", "form", "place", "window", "slots", "n_windows"],
                )

    schema = "key bigint, form int, place bigint, window bigint, slots array<bigint>, n_windows bigint"
    found = df.select(F.col(key).cast("bigint").alias("key"), "text", F.lower("text")).mapInArrow(windowed, schema)
    return found.withColumnRenamed("key", key)


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``doc_id``, ``item_id``, ``n_matched`` and ``coverage`` of each question found in a document.

    A question counts as found where at least ``coverage`` of its windows stand
    in the document in order, with corresponding values, or where VERBATIM of
    its words, or all of fewer, stand there in a row. Null and empty texts match
    nothing. Repeated rows count once. Other columns are ignored.
    """
    asked = template_windows(benchmark.select("item_id", "text").distinct(), "item_id")
    bits = [F.col("window").bitwiseAND(FILTER_BITS - 1), F.shiftrightunsigned("window", 32).bitwiseAND(FILTER_BITS - 1)]
    used = asked.select("form", F.explode(F.array(*bits)).alias("bit")).distinct().collect()  # at most FILTER_BITS rows a form
    passing = np.zeros(FILTER_BITS, bool)
    passing[[r["bit"] for r in used]] = True
    lengths = frozenset(r["form"] - EXACT for r in used if r["form"] > EXACT)
    asked = asked.select("item_id", "form", F.col("place").alias("item_place"), "window", F.col("slots").alias("item_slots"), "n_windows")
    met = template_windows(docs, "doc_id", passing, lengths).drop("n_windows").join(asked, ["window", "form"])

    run = ["doc_id", "item_id", "form", "n_windows"]
    values = F.filter(F.arrays_zip(F.col("item_slots").alias("a"), F.col("slots").alias("b")), lambda x: x["a"] != 0)
    runs = met.groupBy(*run, (F.col("place") - F.col("item_place")).alias("shift")).agg(F.collect_set("item_place").alias("places"), F.array_distinct(F.flatten(F.collect_set(values))).alias("values"))
    corresponds = F.size("values") == F.size(F.array_distinct(F.transform("values", lambda x: x["a"])))
    found = runs.where(corresponds).groupBy(*run).agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).cast("bigint").alias("n_matched"))
    share = F.col("n_matched") / F.col("n_windows")
    first = F.min_by(F.struct("n_matched", share.alias("coverage")), "form").alias("found")
    return found.where((share >= coverage) | (F.col("form") > EXACT)).groupBy("doc_id", "item_id").agg(first).select("doc_id", "item_id", "found.*")


def leaked_questions(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark questions that stand in the stored documents."""
    return contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
