"""From raw documents to packed training windows.

Each stage takes the documents that the one before it kept. All but the last
return documents with the same columns; the last returns packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.contamination import contaminated
from clickflow.llm.credentials import SecretTagger, redact_secrets, sample_sequences
from clickflow.llm.languages import LEAST_SCORE, fit_languages, identify_languages
from clickflow.llm.near_duplicates import near_duplicates
from clickflow.llm.packing import pack_documents
from clickflow.session import work_dir
from clickflow.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a recognisable language; those without a letter or a clear language go.

    Repeated rows are judged alike. All columns stay as they are, whatever their names."""
    aside = {name: f"_own_{name}" for name in docs.columns if name in ("lang_pred", "score")}
    found = identify_languages(docs.withColumnsRenamed(aside), fit_languages(docs)).where(F.col("score") >= LEAST_SCORE)
    return found.select(*[F.col(aside.get(name, name)).alias(name) for name in docs.columns])


def keep_first_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Texts without a word are no copies. Rows repeated with one id stay or go together."""
    return docs.join(near_duplicates(docs).where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_leaked_questions(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no question of the ``benchmark`` table. Null and empty texts hold none."""
    leaks = contaminated(docs, read_table(spark, root, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced. Null texts stay null."""
    return redact_secrets(docs, SecretTagger.train(sample_sequences(docs)))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of the documents in windows of 2,048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("languages", keep_known_languages),
    ("near_duplicates", keep_first_copies),
    ("decontamination", drop_leaked_questions),
    ("secrets", blank_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed pieces of the stored documents. Each stage's result is kept as a table in the shared work folder."""
    docs, folder = read_table(spark, root, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
