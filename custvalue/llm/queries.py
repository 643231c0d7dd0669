"""Each operator applied to whole tables, with the columns that make its result easy to compare.

Every function takes a Spark session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custvalue.config import scratch_path
from custvalue.llm import (
    exact_dedup,
    filter_audit,
    jaccard_join,
    language_id,
    line_quality,
    packing,
    personal_data,
    piece_codec,
    token_counts,
    url_filter,
    warc,
)

TOKEN_LIMIT = 4096
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    return packing.pack_documents(_documents(spark, folder)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def line_quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept after its bad lines are removed."""
    return line_quality.clean_lines(_documents(spark, folder)).drop("clean_text")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size and tokens of every document, and whether it exceeds the token limit."""
    counts = token_counts.count_tokens(_documents(spark, folder))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    return exact_dedup.exact_duplicates(_documents(spark, folder))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which rule decides on every page's url, and how."""
    return url_filter.judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), URL_RULES)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    decoded = piece_codec.decode_texts(piece_codec.encode_texts(_documents(spark, folder)))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join("ids", " ")).alias("ids_sha256"),
        _sha256(F.col("text")).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _documents(spark, folder)
    model = language_id.learn_languages(docs.where(~held_out))
    return language_id.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the personal data found in it: counts by kind and the places of all spans."""
    found = personal_data.personal_spans(_documents(spark, folder))

    def places(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
            ",",
        )

    base = F.filter("spans", lambda span: span["base"])

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, personal_data.BASE_KINDS),
        _sha256(places(base)).alias("base_sha256"),
        places(F.col("spans")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the first of all that near copies link it to: four-word n-grams, 85 percent shared."""
    return jaccard_join.near_duplicates(_documents(spark, folder), shingle_words=4, percent=85)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """For every source, order of five text filters and step: what is kept, removed and lost there."""
    failed = filter_audit.failed_filters(_documents(spark, folder))
    return filter_audit.audit_filters(failed, spark.read.parquet(f"{folder}/labels.parquet"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from a web archive: size and digest of its payload, and which page it repeats."""
    path = scratch_path(spark, "archive")
    warc.write_archive(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return warc.read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
