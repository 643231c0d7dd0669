"""Exact duplicates: frequent texts are settled by a broadcast, all others by one shuffle.

A text that makes up a large share of the corpus would put all of its rows into one shuffle
partition. So a frequent-items sketch (the Misra-Gries family) first names the digests that may be
frequent. Their true group sizes and surviving ids are then counted exactly; this table has at most
``HEAVY_LIMIT`` digests, so it is broadcast and settles those rows where they are. No digest left
over holds more than a small share of the rows, and these meet in an ordinary shuffle of ids and
digests; texts are read once and never shuffled.

Defined cases: a null text counts as empty; a null id never wins against a real one; rows that
repeat both id and text stand or fall together; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custvalue.config import stable

#: Digests that the sketch may name as frequent, and the counters that it keeps to find them.
HEAVY_LIMIT = 1_000
SKETCH_COUNTERS = 10_000


def normalised_text(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(normalised_text(text), 256))


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """For every row: the id that survives among equal texts, the group's size and whether this row stays."""
    digests = stable(
        docs.select(
            F.col(id_column).alias("doc_id"),
            _digest(F.col(text_column)).alias("digest"),
        )
    )
    # Stored, because the sketch may name other digests when it runs again, and both branches must agree.
    winners = F.broadcast(stable(_frequent_groups(digests)))
    settled = digests.join(winners, "digest", "left")
    heavy = settled.where("group_size is not null")
    same_text = Window.partitionBy("digest")
    light = (
        settled.where("group_size is null")
        .select("doc_id", "digest")
        .withColumn("keep_id", F.min("doc_id").over(same_text))
        .withColumn("group_size", F.count(F.lit(1)).over(same_text))
    )
    return heavy.unionByName(light).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _frequent_groups(digests: DataFrame) -> DataFrame:
    """Exact survivors and sizes of the groups whose digests the sketch names: ``HEAVY_LIMIT`` at most."""
    short = digests.select("*", F.xxhash64("digest").alias("short"))
    named = short.agg(
        F.expr(f"approx_top_k(short, {HEAVY_LIMIT}, {SKETCH_COUNTERS})").alias("top")
    ).select(F.explode("top.item").alias("short"))
    return (
        short.join(F.broadcast(named), "short", "left_semi")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that survive, with all their columns.

    Rows are recognised by id and text, so a copy without an id, or with one that another text has as
    well, takes no other row along.
    """
    dropped = (
        exact_duplicates(docs, id_column, text_column)
        .where(~F.col("kept"))
        .select(F.col("doc_id").alias("dropped_id"), F.unhex("text_sha256").alias("dropped_text"))
        .distinct()
    )
    same = docs[id_column].eqNullSafe(dropped["dropped_id"]) & (_digest(docs[text_column]) == dropped["dropped_text"])
    return docs.join(dropped, same, "left_anti")
