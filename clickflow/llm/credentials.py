"""Secrets in texts: fixed patterns, and a conditional random field for the rest.

The field tags every token of a text as beginning, inside or outside a secret.
It looks at a token's shape, its neighbours and the whole text's make-up, and
Viterbi decoding picks the best sequence. It learns from a bounded sample of
the corpus, in which the patterns mark secrets, and from invented credentials
put into the same texts. Tokens, features and decoding are numpy passes over
blocks of texts.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickflow.llm.textbytes import LOWER_VALUES, RangeHasher, blocks, mix, text_buffer
from clickflow.sources.tables import read_table

KINDS = ("assign", "access", "hex", "tagged")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: A text without any of these, in either case, has no match of ASSIGN.
NAMES = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
REST = re.compile(r"""[^\s"',;.)]*""")

OUTSIDE, BEGIN, INSIDE = range(3)
#: Longer words, and those with digits, are known by their shape only.
LONG_WORD = 12
#: Texts are decoded in parts of this many tokens, each with a margin of its neighbours' tokens on both sides.
STEP, MARGIN = 96, 16

#: The field learns from about this many documents ...
SAMPLE_DOCUMENTS = 1_000
#: ... and from this many characters on either side of a place in each.
SAMPLE_REACH = 80
#: Invented credentials and look-alikes for each of these documents.
INVENTED = 6
EPOCHS = 60
WEIGHTS = 1 << 16

#: What introduces a credential in the invented examples, and what stands between it and the value.
CUES = "password passwd pwd pass passphrase passcode secret token key apikey credential auth".split()
LINKS = (" ", " ", ": ", "=", " = ", " is ", '="', ' = "')

Span = tuple[str, int, int]


class Example(NamedTuple):
    """A piece of a text, the secrets in it (start, end), and its whole text's features."""

    piece: str
    secrets: list[tuple[int, int]]
    whole: int


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns as (kind, start, end), in order of start, then kind."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


#: Classes of bytes: 0 space and controls, 1 marks that stand alone, then what words are made of.
_DIGIT, _LOWER, _UPPER, _JOINER, _OTHER = range(2, 7)
_CLASS = np.zeros(256, np.uint8)
_CLASS[33:] = 1
_CLASS[48:58], _CLASS[97:123], _CLASS[65:91] = _DIGIT, _LOWER, _UPPER
_CLASS[list(b"+/_-")] = _JOINER
_CLASS[128:] = _OTHER


def token_ranges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all tokens of a block in bytes, and each text's first token (n + 1 entries)."""
    kind = _CLASS[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    edge[:-1] |= kind < 2
    edge[1:] |= kind < 2
    starts, ends = np.flatnonzero(edge[:-1] & (kind > 0)), np.flatnonzero(edge[1:] & (kind > 0)) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A number for what each whole text looks like: its size, and how much of it is code marks."""
    sizes = np.diff(offsets)
    code = np.concatenate([[0], np.cumsum(np.isin(data, list(b"={};")), dtype=np.int64)])
    share = np.minimum(9, 40 * np.diff(code[offsets]) // (sizes + 1))
    return np.log2(sizes + 1).astype(np.int64) // 2 * 10 + share


def token_features(data: np.ndarray, tokens: tuple[np.ndarray, np.ndarray, np.ndarray], whole: np.ndarray) -> np.ndarray:
    """Numbers of the features of every token, one row per feature."""
    starts, ends, firsts = tokens
    n, kind, sizes = len(starts), _CLASS[data], ends - starts
    places = np.arange(n)
    owners = np.repeat(np.arange(len(whole)), np.diff(firsts))
    first = firsts[owners]

    def count(held: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(held, dtype=np.int32)])
        return sums[ends] - sums[starts]

    turns = np.zeros(len(data), bool)
    turns[1:] = kind[1:] != kind[:-1]
    changes = count(turns) - turns[starts]
    upper = count(kind == _UPPER)
    title = (upper == 1) & (kind[starts] == _UPPER)
    make = sum((count(kind == k) > 0) * (1 << i) for i, k in enumerate((_DIGIT, _LOWER, _JOINER, _OTHER))) + 16 * np.where(title, 1, 2 * (upper > 0))
    alone = kind[starts] == 1
    make = np.where(alone, 100 + data[starts], make).astype(np.uint64)
    shape = make + np.uint64(1000) * (np.minimum(changes, 7) * 10 + np.minimum(sizes // 4, 9)).astype(np.uint64)
    known = (sizes < LONG_WORD) & (count(kind == _DIGIT) == 0)
    names = np.where(known, RangeHasher(data, LOWER_VALUES)(starts, ends), np.uint64(1))

    def at(values: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Values of other tokens of the same text, 0 beyond its ends."""
        there = (places >= first) & (places < firsts[owners + 1])
        return np.where(there, values[np.clip(places, 0, n - 1)], np.uint64(0))

    # The last two words before a token, whatever marks stand between.
    before = np.concatenate([[-1], np.maximum.accumulate(np.where(alone, -1, places))[:-1]])
    cue, cue2 = at(names, before), at(names, np.where(before < 0, -1, before[before]))
    glued = np.concatenate([[False], starts[1:] == ends[:-1]]) & (places > first)
    joined = glued + np.uint64(2) * np.append(glued[1:], False)
    size = whole[owners].astype(np.uint64)
    back, onward = at(shape, places - 1), at(make, places + 1)
    features = (
        (np.zeros(n, np.uint64),),
        (shape,),
        (names,),
        (at(names, places - 1),),
        (at(names, places - 2),),
        (at(names, places + 1),),
        (back, make),
        (joined, make, onward),
        (cue,),
        (cue, make),
        (cue2, make),
        (size // np.uint64(10), make),
        (size % np.uint64(10), make),
    )
    numbers = np.empty((len(features), n), np.int32)
    for k, parts in enumerate(features):
        value = np.full(n, k + 1, np.uint64)
        for part in parts:
            value = mix(value * np.uint64(0x9E3779B97F4A7C15) + part)
        numbers[k] = value % np.uint64(WEIGHTS)
    return numbers


@dataclass
class SecretTagger:
    """A linear-chain conditional random field over three tags."""

    weights: np.ndarray  # feature x tag
    moves: np.ndarray  # tag x next tag

    @classmethod
    def train(cls, examples: list[Example]) -> SecretTagger:
        """Fit to examples by Adam on the conditional likelihood, all sequences side by side."""
        weights, moves = np.zeros((WEIGHTS, 3), np.float32), np.zeros((3, 3))
        data, offsets = text_buffer(pa.array([x.piece for x in examples], pa.string()))
        tokens = token_ranges(data, offsets)
        starts, ends, firsts = tokens
        if not len(starts):
            return cls(weights - np.float32([-1, 0, 0]), moves)
        numbers = token_features(data, tokens, np.array([x.whole for x in examples]))
        marks = np.zeros(len(starts), np.int64)
        for k, x in enumerate(examples):
            for a, b in x.secrets:
                a, b = (offsets[k] + len(x.piece[:c].encode()) for c in (a, b))
                i, j = np.searchsorted(ends, a, "right"), np.searchsorted(starts, b)
                marks[i:j] = INSIDE
                marks[i : min(i + 1, j)] = BEGIN
        # Longest sequences first, so that those still going on at a step are the first ``going[step]``.
        sizes = np.diff(firsts)
        order, rows = np.argsort(-sizes, kind="stable"), np.repeat(np.arange(len(sizes)), sizes)
        steps, rows = np.arange(len(starts)) - firsts[rows], np.argsort(order)[rows]
        going = np.bincount(steps)
        n, longest, last = len(sizes), len(going), np.maximum(sizes[order] - 1, 0)
        used, features = np.unique(numbers, return_inverse=True)
        features, own = features.reshape(numbers.shape), np.zeros((len(used), 3))
        follows = marks[1:][np.diff(rows) == 0], marks[:-1][np.diff(rows) == 0]
        true_moves = np.bincount(3 * follows[1] + follows[0], minlength=9).reshape(3, 3)
        state = [[np.zeros_like(x), np.zeros_like(x)] for x in (own, moves)]
        for step in range(1, EPOCHS + 1):
            scores = np.zeros((longest, n, 3))
            scores[steps, rows] = sum(own[x] for x in features)
            ahead, back, pairs = scores.copy(), np.zeros_like(scores), np.zeros((3, 3))
            for t in range(1, longest):
                m = going[t]
                ahead[t, :m] += np.logaddexp.reduce(ahead[t - 1, :m, :, None] + moves, axis=1)
            total = np.logaddexp.reduce(ahead[last, np.arange(n)], axis=1)[:, None]
            for t in range(longest - 1, 0, -1):
                m = going[t]
                onward = moves + (scores[t, :m] + back[t, :m])[:, None, :]
                pairs += np.exp(ahead[t - 1, :m, :, None] + onward - total[:m, :, None]).sum(0)
                back[t - 1, :m] = np.logaddexp.reduce(onward, axis=2)
            wrong = (np.exp(ahead + back - total)[steps, rows] - np.eye(3)[marks]) / n
            slope = np.stack([sum(np.bincount(x, wrong[:, tag], len(used)) for x in features) for tag in range(3)], 1) + 1e-4 * own
            for x, g, (first, second) in ((own, slope, state[0]), (moves, (pairs - true_moves) / n, state[1])):
                first += 0.1 * (g - first)
                second += 0.001 * (g * g - second)
                x -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights[used] = own
        return cls(weights, moves)

    def tag(self, features: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """The best tag of every token by Viterbi decoding; ties go to the tag first in order."""
        scores = sum(self.weights.take(x, axis=0) for x in features)
        # A token in a secret changes at most two moves. Where no token's scores make up for that, all are outside.
        gain = 2 * max(self.moves.max() - self.moves[OUTSIDE, OUTSIDE], 0)
        doubtful = np.concatenate([[0], np.cumsum(np.maximum(scores[:, BEGIN], scores[:, INSIDE]) + gain >= scores[:, OUTSIDE])])
        parts = -(-np.diff(firsts) // STEP)
        owners = np.repeat(np.arange(len(parts)), parts)
        starts = firsts[owners] + STEP * (np.arange(len(owners)) - np.repeat(np.cumsum(parts) - parts, parts))
        first, end = np.maximum(starts - MARGIN, firsts[owners]), np.minimum(starts + STEP + MARGIN, firsts[owners + 1])
        unsure = doubtful[end] > doubtful[first]
        starts, first, end = starts[unsure], first[unsure], end[unsure]
        places = starts - MARGIN + np.arange(STEP + 2 * MARGIN)[:, None]
        held = (places >= first) & (places < end)
        own = np.where(held[..., None], scores[np.where(held, places, 0)], np.float32([0, -1e9, -1e9]))
        best, came = own[0], np.zeros(own.shape, np.int8)
        for t in range(1, len(own)):
            through = best[:, :, None] + self.moves
            came[t] = through.argmax(1)
            best = through.max(1) + own[t]
        tags, last, every = np.zeros(features.shape[1], np.int8), best.argmax(1), np.arange(len(starts))
        for t in range(len(own) - 1, MARGIN - 1, -1):
            if t < MARGIN + STEP:
                tags[places[t][held[t]]] = last[held[t]]
            last = came[t][every, last]
        return tags

    def spans(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, start, end) in characters of the tagged secrets in a block of texts."""
        tokens = token_ranges(data, offsets)
        starts, ends, firsts = tokens
        if not len(starts):
            return
        tags = self.tag(token_features(data, tokens, text_features(data, offsets)), firsts)
        fresh = (tags == BEGIN) | ((tags == INSIDE) & (np.concatenate([[OUTSIDE], tags[:-1]]) == OUTSIDE))
        fresh[firsts[firsts < len(tags)]] |= tags[firsts[firsts < len(tags)]] != OUTSIDE
        begins = np.flatnonzero(fresh)
        if not len(begins):
            return
        stops = np.flatnonzero(fresh | (tags == OUTSIDE))
        after = np.searchsorted(stops, begins, "right")
        lasts = np.append(stops, len(tags))[after] - 1
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        owners = np.searchsorted(firsts, begins, "right") - 1
        origin = characters[offsets[owners]]
        yield from zip(owners.tolist(), (characters[starts[begins]] - origin).tolist(), (characters[ends[lasts]] - origin).tolist())


def _invented(words: list[str], rng: random.Random) -> tuple[str, int, int]:
    """A made-up credential with its cue, and where its value stands; or a harmless look-alike, with no value."""
    word, cue, link = rng.choice(words), rng.choice(CUES), rng.choice(LINKS)
    key = "".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789", k=rng.randint(12, 40)))
    numbered = f"{word}{rng.randint(0, 9999)}"
    phrase = rng.choice("-_").join(rng.choices(words, k=rng.randint(3, 5)))
    marked = f"{key[:rng.randint(2, 12)]}{rng.choice('$!@#%&*')}{key[-rng.randint(2, 8):]}"
    if rng.random() < 0.4:
        shown = rng.choice([f"{cue} {word}", f"{cue} is {word}", f"{word} {numbered}", f"{word} {phrase}", f"{word} {rng.randint(0, 10**6)}-{phrase}"])
        return shown, 0, 0
    value = rng.choice([key, numbered, phrase, marked])
    cue = rng.choice([cue, cue, cue.upper(), cue.title()])
    if rng.random() < 0.3:  # a random key is a secret under any name that it is assigned to
        cue, link, value = rng.choice([word, word + cue, f"{word}_{cue}"]), rng.choice(LINKS[3:5] + LINKS[6:]), key
    start = len(cue + link)
    return f"{cue}{link}{value}{link[-1] if link[-1] == chr(34) else rng.choice(['', '', '.', ','])}", start, start + len(value)


def _examples(text: str, whole: int) -> Iterator[Example]:
    """Two pieces of a text as it is, the first around a secret if a pattern finds one, and invented credentials among its words."""
    rng = random.Random(zlib.crc32(text.encode()))
    # An assigned value may go on with marks that the pattern does not take.
    marked = [(m.start(2), REST.match(text, m.end()).end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LONG_WORD]
    marked += [x[1:] for x in pattern_spans(text) if x[0] != "assign"]
    for place in (rng.choice(marked)[0] if marked else rng.randrange(len(text)), rng.randrange(len(text))):
        a, b = text.rfind(" ", 0, max(place - SAMPLE_REACH, 0)) + 1, text.find(" ", place + SAMPLE_REACH)
        a, b = max(a, place - 2 * SAMPLE_REACH), min(b if b >= 0 else len(text), place + 2 * SAMPLE_REACH)
        piece, inside = text[a:b], [(max(x - a, 0), min(y, b) - a) for x, y in marked if x < b and y > a]
        if inside or not any(cue in piece.lower() for cue in CUES):  # what follows a cue may be a secret that no pattern knows
            yield Example(piece, inside, whole)
    words = re.findall("[a-z]{3,9}", piece) or ["river"]
    for _ in range(INVENTED):
        shown, start, end = _invented(words, rng)
        head, tail = (" ".join(rng.choices(words, k=rng.randint(0, 6))) for _ in range(2))
        at = len(head) + 1
        yield Example(f"{head} {shown} {tail}", [(at + start, at + end)] if end else [], whole)


def sample_sequences(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> list[Example]:
    """Examples from about ``sample`` documents drawn by a hash of their id. Null and empty texts give none."""

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(0))
            rows: list[Example] = []
            for i, j in blocks(offsets):
                at = offsets[i : j + 1]
                whole = text_features(data[at[0] : at[-1]], at - at[0])
                for k in range(i, j):
                    if offsets[k] < offsets[k + 1]:
                        rows += _examples(batch.column(0)[k].as_py(), int(whole[k - i]))
            secrets = pa.array([[y for x in row.secrets for y in x] for row in rows], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array([x.piece for x in rows], pa.string()), secrets, pa.array([x.whole for x in rows], pa.int32())], ["piece", "secrets", "whole"])

    rate = min(1.0, sample / max(docs.count(), 1))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    drawn = docs.where(draw < rate).select("text").mapInArrow(labelled, "piece string, secrets array<int>, whole int").collect()
    return sorted(Example(r.piece, list(zip(r.secrets[::2], r.secrets[1::2])), r.whole) for r in drawn)


def text_spans(column: pa.Array, tagger: SecretTagger) -> list[list[Span]]:
    """All spans of each text, by start, then kind: those of the patterns, and tagged ones that reach beyond them."""
    data, offsets = text_buffer(column)
    found = [pattern_spans(t.as_py() or "") for t in column]
    for i, j in blocks(offsets):
        at = offsets[i : j + 1]
        extra: dict[int, list[Span]] = {}
        for k, start, end in tagger.spans(data[at[0] : at[-1]], at - at[0]):
            extra.setdefault(i + k, []).append(("tagged", start, end))
        for k, tagged in extra.items():
            reach, kept = 0, []
            # Wider spans first, so that a tagged span follows every pattern's span that may cover it.
            for span in sorted([*found[k], *tagged], key=lambda x: (x[1], -x[2], KINDS.index(x[0]))):
                if span[0] != "tagged":
                    reach = max(reach, span[2])
                if span[0] != "tagged" or span[2] > reach:
                    kept.append(span)
            found[k] = sorted(kept, key=lambda x: (x[1], KINDS.index(x[0])))
    return found


def find_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) of every document, by start, then kind.

    Positions count characters, the end exclusive. A null or empty text has no
    spans, and repeated rows get a result each. Other columns are ignored.
    """

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            rows = [[dict(zip(("kind", "start", "end"), y)) for y in x] for x in text_spans(batch.column(1), tagger)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(searched, "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>")


def redact_secrets(docs: DataFrame, tagger: SecretTagger, shown: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; other columns and texts stay as they are."""

    def blanked(text: str, spans: list[Span]) -> str:
        parts, at = [], 0
        for _, start, end in spans:
            if start >= at:
                parts += [text[at:start], shown]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    def redacted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            spans = text_spans(column, tagger)
            texts = pa.array([blanked(column[k].as_py(), x) for k, x in enumerate(spans) if x], column.type)
            column = pc.replace_with_mask(column, pa.array(map(bool, spans), pa.bool_()), texts)
            yield batch.set_column(batch.schema.get_field_index("text"), "text", column)

    fields = [StructField("text", StringType()) if f.name == "text" else f for f in docs.schema.fields]
    return docs.mapInArrow(redacted, StructType(fields))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of secrets in every stored document."""
    docs = read_table(spark, root, "documents")
    found = find_secrets(docs, SecretTagger.train(sample_sequences(docs)))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("spans", lambda x: x["kind"] != "tagged")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
