"""Prepare a document corpus for language-model training, stage by stage.

Each stage takes the documents that the one before it kept, applies one
operator to all of them, and returns the documents to go on with; the last one
returns their places in training sequences.  ``run`` writes every stage as
Parquet to the shared folder, so a lost executor never costs finished stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.llm import contamination, credentials, jobs, language, packing, simhash
from muster.llm.steps import saved


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a text in any language; learn from the labelled ones."""
    model = language.train_language_model(docs.select("text", "lang"))
    found = language.with_language(docs.select("text", F.struct("*").alias("doc")), model)
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the ``benchmark`` table."""
    return contamination.without_contaminated(docs, jobs.read(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all documents, with secrets in their texts replaced by a mark."""
    return credentials.redacted(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1024 tokens."""
    return packing.packed_sequences(docs, jobs.vocabulary())


STAGES = [
    ("language", keep_identified),
    ("near duplicates", drop_near_duplicates),
    ("benchmark items", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"stage_{name.replace(' ', '_')}")
    return docs
