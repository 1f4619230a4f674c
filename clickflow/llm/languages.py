"""Language identification by a convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text's bytes.
Each filter's highest response in a window feeds a softmax over the languages,
and a text's prediction is the mean over all its windows. Training and
prediction are numpy; the network is small enough to travel with each task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from clickflow.llm.textbytes import blocks, text_buffer
from clickflow.sources.tables import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
UNKNOWN = "und"

#: The network learns from about this many documents of each language ...
SAMPLE_DOCUMENTS = 400
#: ... and at most this many windows of each, spread over its text.
SAMPLE_WINDOWS = 6
EPOCHS = 10
BATCH = 128
#: Documents whose best language scores less are rejected.
LEAST_SCORE = 0.4


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts, padded with zeros, and the text of each."""
    counts = -(-np.diff(offsets) // WINDOW)
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (offsets[owner] + place * WINDOW)[:, None] + np.arange(WINDOW)
    inside = at < offsets[owner + 1][:, None]
    return np.where(inside, data[np.minimum(at, len(data) - 1)], 0) if len(owner) else np.zeros((0, WINDOW), np.uint8), owner


@dataclass
class ByteNetwork:
    """Filter weights by width, place and byte; and the softmax layer."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(cls, texts: np.ndarray, labels: np.ndarray, languages: list[str]) -> ByteNetwork:
        """Fit to windows (n x WINDOW bytes) with language numbers, by Adam on the cross entropy."""
        rng = np.random.default_rng(11)
        values = {w: rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
        values["weights"] = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        values["bias"] = np.zeros(len(languages), np.float32)
        first = {k: np.zeros_like(v) for k, v in values.items()}
        second = {k: np.zeros_like(v) for k, v in values.items()}
        step = 0
        for _ in range(EPOCHS):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), BATCH):
                own = order[at : at + BATCH]
                x, rows = texts[own].copy(), np.arange(len(own))[:, None]
                # A third of the windows are cut short, as short texts are.
                size = np.where(rng.random(len(own)) < 0.33, rng.integers(12, WINDOW, len(own)), WINDOW)
                x[np.arange(WINDOW) >= size[:, None]] = 0
                best, pooled = {}, []
                for w in WIDTHS:
                    out = sum(values[w][k][x[:, k : WINDOW - w + 1 + k]] for k in range(w))
                    best[w] = out.argmax(1)
                    pooled.append(np.take_along_axis(out, best[w][:, None], 1)[:, 0])
                features = np.maximum(np.hstack(pooled), 0)
                scores = features @ values["weights"] + values["bias"]
                wrong = np.exp(scores - scores.max(1, keepdims=True))
                wrong /= wrong.sum(1, keepdims=True)
                wrong[np.arange(len(own)), labels[own]] -= 1
                wrong /= len(own)
                slopes = {"weights": features.T @ wrong, "bias": wrong.sum(0)}
                back = (wrong @ values["weights"].T) * (features > 0)
                for n, w in enumerate(WIDTHS):
                    slopes[w] = np.zeros_like(values[w])
                    for k in range(w):
                        np.add.at(slopes[w][k], (x[rows, best[w] + k], np.arange(FILTERS)), back[:, n * FILTERS : (n + 1) * FILTERS])
                step += 1
                for key, slope in slopes.items():
                    first[key] = 0.9 * first[key] + 0.1 * slope
                    second[key] = 0.999 * second[key] + 0.001 * slope**2
                    values[key] -= 0.01 * (first[key] / (1 - 0.9**step)) / (np.sqrt(second[key] / (1 - 0.999**step)) + 1e-8)
        return cls(languages, {w: values[w] for w in WIDTHS}, values["weights"], values["bias"])

    def predictor(self):
        """A function from windows to language probabilities, with the responses to byte pairs tabulated."""
        pair = {(w, k): (self.filters[w][k][:, None] + self.filters[w][k + 1]).reshape(1 << 16, FILTERS) for w, k in ((2, 0), (3, 0), (4, 0), (4, 2))}
        here, last, ahead = np.hstack([pair[2, 0], pair[3, 0], pair[4, 0]]), self.filters[3][2], pair[4, 2]

        def predict(texts: np.ndarray) -> np.ndarray:
            bytes_ = np.ascontiguousarray(texts.T)
            pairs = bytes_[:-1].astype(np.int32) * 256 + bytes_[1:]
            best = np.full((len(texts), here.shape[1]), -np.inf, np.float32)
            for at in range(WINDOW - 1):
                out = here[pairs[at]]
                if at + 2 < WINDOW:
                    out[:, FILTERS : 2 * FILTERS] += last[bytes_[at + 2]]
                if at + 3 < WINDOW:
                    out[:, 2 * FILTERS :] += ahead[pairs[at + 2]]
                # A filter that reaches over the window's end does not count there.
                np.maximum(best[:, : min(3, WINDOW - 1 - at) * FILTERS], out[:, : min(3, WINDOW - 1 - at) * FILTERS], out=best[:, : min(3, WINDOW - 1 - at) * FILTERS])
            scores = np.maximum(best, 0) @ self.weights + self.bias
            scores = np.exp(scores - scores.max(1, keepdims=True))
            return scores / scores.sum(1, keepdims=True)

        return predict


def fit_languages(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ByteNetwork:
    """A network for the languages in ``lang``, from about ``sample`` documents of each.

    Documents are drawn by a hash of their id at a rate set by the number of
    documents of their language. Texts without a letter teach nothing. Without any labelled
    text the network knows ``und`` alone.
    """
    docs = docs.where(F.col("lang").isNotNull() & F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}  # one row per language
    if not counts:
        return ByteNetwork([UNKNOWN], {w: np.zeros((w, 256, FILTERS), np.float32) for w in WIDTHS}, np.zeros((len(WIDTHS) * FILTERS, 1)), np.zeros(1))
    rates = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample / n))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, owner = windows(*text_buffer(batch.column(1)))
            firsts = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            chosen = [np.unique(np.linspace(a, b - 1, min(SAMPLE_WINDOWS, b - a)).astype(int)) for a, b in zip(firsts[:-1], firsts[1:])]
            rows = np.concatenate(chosen) if chosen else np.zeros(0, int)
            langs = batch.column(0).take(pa.array(owner[rows]))
            yield pa.RecordBatch.from_arrays([langs, pa.array([x.tobytes() for x in found[rows]], pa.binary())], ["lang", "bytes"])

    drawn = docs.where(draw < F.element_at(rates, F.col("lang"))).select("lang", "text").mapInArrow(cut, "lang string, bytes binary").collect()
    drawn = sorted((r["lang"], bytes(r["bytes"])) for r in drawn)
    languages = sorted(counts)
    texts = np.frombuffer(b"".join(b for _, b in drawn), np.uint8).reshape(-1, WINDOW)
    return ByteNetwork.train(texts, np.array([languages.index(lang) for lang, _ in drawn]), languages)


def identify_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the mean probability over all windows of a text.

    A text that is null, empty or without a letter is ``und`` with score 0.
    Ties go to the language first in order. Columns with the new names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    fields = docs.schema.fields

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = network.predictor()
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            means = np.zeros((batch.num_rows, len(network.languages)))
            for i, j in blocks(offsets):
                at = offsets[i : j + 1]
                texts, owner = windows(data[at[0] : at[-1]], at - at[0])
                for k in range(0, len(texts), 8192):
                    np.add.at(means, i + owner[k : k + 8192], predict(texts[k : k + 8192]))
            means /= np.maximum(-(-np.diff(offsets) // WINDOW), 1)[:, None]
            names = pa.array(network.languages).take(pa.array(means.argmax(1)))
            scores = pa.array(np.minimum(means.max(1), 1.0))
            yield pa.RecordBatch.from_arrays([*batch.columns, names, scores], [*batch.schema.names, "lang_pred", "score"])

    schema = StructType([*fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.mapInArrow(predicted, schema)
    return found.select(
        *[f.name for f in fields],
        F.when(lettered, F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(lettered, F.col("score")).otherwise(0.0).alias("score"),
    )


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all ids, never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every stored document, learned from the other four fifths."""
    docs = read_table(spark, root, "documents")
    aside = held_out(F.col("doc_id"))
    network = fit_languages(docs.where(~aside))
    return identify_languages(docs.select("doc_id", "text"), network).select("doc_id", aside.alias("held_out"), "lang_pred", "score")
