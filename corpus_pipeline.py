"""From raw documents to training sequences, in five stages.

Each stage is a function of (spark, docs, folder). All but the last return rows with the columns of
``documents``; the last returns the pieces of the packed sequences. ``run`` writes what each stage returns as
Parquet and hands it, read again, to the next, so that a stage never repeats the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custvalue.config import stable
from custvalue.llm import exact_dedup, jaccard_join, language_id, packing, personal_data


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the model can tell with enough certainty; it learns from the labelled ones."""
    model = language_id.learn_languages(docs)
    return language_id.keep_identified(docs, model)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with the same text."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.drop_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return personal_data.redact(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents, packed into sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("known_language", known_language),
    ("without_copies", without_copies),
    ("without_near_copies", without_near_copies),
    ("without_personal_data", without_personal_data),
    ("training_sequences", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stable(stage(spark, docs, folder))
    return docs
