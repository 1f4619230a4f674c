"""How document filters interact: what each would remove at every place of every order.

Each document is reduced to which filters it fails. A part of the corpus (its
source) then is a tensor of counts with one axis of length two, pass or fail,
for each filter. Every figure of the report is a contraction of that tensor: an
axis is weighted to select documents that pass the filter, that fail it, or all.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.sources.tables import read_table

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
#: Parts whose tensors are contracted together.
PARTS = 256
REPEATED = "E"


def text_failures(text: Column) -> dict[str, Column]:
    """The filters on a document's own text, by letter; true where it fails.

    A: too few words. B: most words are repetitions. C: many capitals. D: signs of markup.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.char_length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame, part: str, failures: Mapping[str, Column]) -> DataFrame:
    """``part``, ``cell`` (bit k set: fails filter k), ``n`` documents, ``good`` and ``toxic`` ones.

    The last filter is that of repeated texts, which all but the document with the smallest
    id fail. Equal texts are folded into one row per part before they are compared.
    """
    cell = sum((F.when(failed, 1 << k).otherwise(0) for k, failed in enumerate(failures.values())), F.lit(0))
    text = F.coalesce("text", F.lit("")).alias("text")
    seen = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), text)
    seen = seen.select("doc_id", "part", cell.alias("cell"), F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"))
    marks = labels.groupBy("doc_id").agg(*[F.coalesce(F.max(c), F.lit(0)).cast("int").alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    known = seen.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"])
    folded = known.groupBy("digest", "cell", "part", "good", "toxic").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    own = F.struct("first", "part", "cell", "good", "toxic")
    is_first = (own == F.min(own).over(Window.partitionBy("digest"))).cast("bigint")
    passing, repeating = F.struct("cell", F.col("_first").alias("n")), F.struct((F.col("cell") + (1 << len(failures))).alias("cell"), (F.col("n") - F.col("_first")).alias("n"))
    split = folded.withColumn("_first", is_first).select("part", "good", "toxic", F.explode(F.array(passing, repeating)).alias("_c"))
    sums = [F.sum(F.col("_c.n") * weight).alias(name) for name, weight in (("n", F.lit(1)), ("good", F.col("good")), ("toxic", F.col("toxic")))]
    return split.where(F.col("_c.n") > 0).groupBy("part", F.col("_c.cell").alias("cell")).agg(*sums)


def contract(counts: np.ndarray, choices: list[list[tuple[int, int]]]) -> np.ndarray:
    """Sums of ``counts`` (part, kind, then an axis per filter), one for each list of PASS, FAIL or ALL per axis."""
    weights = np.array(choices)
    axes = "abcdefghijklmno"[: weights.shape[1]]
    formula = f"pq{axes}," + ",".join(f"z{a}" for a in axes) + "->pqz"
    return np.einsum(formula, counts, *weights.transpose(1, 0, 2), optimize="greedy")


def interactions(counts: DataFrame, letters: str) -> DataFrame:
    """The report of ``failure_counts``: for every part, order of the filters and step, the documents

    - ``kept`` after the step, ``removed`` by it, ``redundant`` (fail its filter, but an earlier one removed them),
    - ``unique_fails`` (fail its filter only), ``good_lost`` and ``toxic_lost`` among the removed,
    - ``shapley``: what its filter removes, summed over all orders.

    The rows of a part follow from its tensor of counts alone, so parts are reported in batches.
    """
    size = len(letters)
    orders = ["".join(p) for p in permutations(letters)]
    steps = [(order, k, order[k], order[:k]) for order in orders for k in range(size)]

    def choose(own: tuple[int, int], letter: str, others: tuple[int, int], among: str) -> list[tuple[int, int]]:
        return [own if x == letter else others if x in among else ALL for x in letters]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [choose(PASS, f, PASS, before) for _, _, f, before in steps]
        removed = [choose(FAIL, f, PASS, before) for _, _, f, before in steps]
        failed = [choose(FAIL, f, ALL, "") for _, _, f, _ in steps]
        only = [choose(FAIL, f, PASS, letters) for _, _, f, _ in steps]
        filters = np.array([letters.index(f) for _, _, f, _ in steps])
        same = (filters[:, None] == np.arange(size)).astype(np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, PARTS):
                rows = batch.slice(at, PARTS)
                tensor = np.zeros((rows.num_rows, 3, 1 << size), np.int64)
                cells = rows.column("cells")
                owner = np.repeat(np.arange(rows.num_rows), np.asarray(cells.value_lengths()))
                items = cells.flatten()
                for kind, name in enumerate(("n", "good", "toxic")):
                    tensor[owner, kind, items.field("cell").to_numpy()] = items.field(name).to_numpy()
                # The first filter is the lowest bit, hence the last axis.
                tensor = tensor.reshape(rows.num_rows, 3, *[2] * size).transpose(0, 1, *range(size + 1, 1, -1))
                gone = contract(tensor, removed)
                fails = contract(tensor[:, :1], failed)[:, 0]
                columns = [contract(tensor[:, :1], kept)[:, 0], gone[:, 0], fails - gone[:, 0], contract(tensor[:, :1], only)[:, 0], gone[:, 1], gone[:, 2], gone[:, 0] @ same @ same.T]
                parts = rows.column("part").take(pa.array(np.repeat(np.arange(rows.num_rows), len(steps))))
                names = pa.array([order for order, *_ in steps] * rows.num_rows)
                places = pa.array([k + 1 for _, k, *_ in steps] * rows.num_rows, pa.int32())
                yield pa.RecordBatch.from_arrays([parts, names, places, *[pa.array(c.ravel()) for c in columns]], schema.replace(" string", "").replace(" int", "").replace(" bigint", "").split(", "))

    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))
    tensors = counts.groupBy("part").agg(F.collect_list(F.struct("cell", "n", "good", "toxic")).alias("cells"))  # at most 2 ** size cells a part
    return tensors.mapInArrow(report, schema)


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """``interactions`` of the filters of ``text_failures`` and E, repeated texts, for each value of ``part``.

    Null texts are empty, and an empty one repeats every earlier empty text. A null
    part is the empty string. Documents without a label are neither good nor toxic.
    Of rows repeated with one id, one counts as the first. An empty table gives no
    rows; other columns are ignored.
    """
    failures = text_failures(F.col("text"))
    return interactions(failure_counts(docs, labels, part, failures), "".join(failures) + REPEATED)


def document_filters(spark: SparkSession, root: str) -> DataFrame:
    """The filter report of the stored documents for each source."""
    return audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
