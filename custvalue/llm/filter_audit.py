"""How text filters interact: what each removes at each place of every possible order.

Five filters judge every document on its whole text: too few words (A), too little variety of words (B), too many
capitals (C), symbols (D), and a copy of an earlier document's text (E). The words and distinct words come from the
row sums and the entries of the document-term matrix; the other marks travel with the matrix's rows.

A document's result in any order depends only on which filters it fails. So documents are counted once by part and
set of failed filters, and all orders are worked out from these few counts.

Defined cases: a null text counts as empty, a null part as the empty string; a null id comes after all others, and
rows with the smallest id of a text are no copies, even if repeated; documents without a label count as neither good
nor toxic; several labels of one document count as one that has all their marks; an empty table gives an empty result.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custvalue.config import stable
from custvalue.llm.term_matrix import term_matrix

LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
SYMBOLS = "[#$%&*|]"
FILTERS = "ABCDE"


def failed_filters(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "source"
) -> DataFrame:
    """For every row ``doc_id``, ``part`` and ``failed``, the letters of the filters that the text fails."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    marked = docs.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
        (100 * capitals > MOST_CAPITALS_PERCENT * F.length(text)).alias("capitals"),
        text.rlike(SYMBOLS).alias("symbols"),
        F.unhex(F.sha2(text, 256)).alias("text_key"),
        text.alias("text"),
    )
    matrix = term_matrix(marked, ["doc_id", "part", "capitals", "symbols", "text_key"])
    rows = stable(
        matrix.select(F.inline(F.arrays_zip("rows", "row_sums", "row_terms"))).select("rows.*", "row_sums", "row_terms")
    )
    # Joined by text and id: the copies of a frequent text spread over all tasks.
    first = rows.groupBy("text_key").agg(F.min("doc_id").alias("first_id")).withColumnRenamed("text_key", "first_key")
    is_first = (F.col("text_key") == F.col("first_key")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    fails = {
        "A": F.col("row_sums") < LEAST_WORDS,
        "B": 100 * F.col("row_terms") < LEAST_DISTINCT_PERCENT * F.col("row_sums"),
        "C": F.col("capitals"),
        "D": F.col("symbols"),
        "E": F.col("first_key").isNull(),
    }
    letters = F.concat(*(F.when(failed, letter).otherwise("") for letter, failed in fails.items()))
    return rows.join(first, is_first, "left").select("doc_id", "part", letters.alias("failed"))


def audit_filters(failed: DataFrame, labels: DataFrame, filters: str = FILTERS) -> DataFrame:
    """For every part, order of the filters and step: what is kept, removed and lost there.

    ``failed`` comes from :func:`failed_filters`; ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (1 if so).
    """
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    counts = (
        failed.join(marks, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(
            F.count(F.lit(1)).alias("docs"),
            F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
            F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"),
        )
    )
    # At most one entry for each set of filters.
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "docs", "good", "toxic")).alias("groups"))
    orders = F.array(*(F.lit("".join(order)) for order in permutations(filters)))
    steps = (
        parts.withColumn("filter_order", F.explode(orders))
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))
        .withColumn("own", F.substring("filter_order", F.col("step"), F.lit(1)))
        .withColumn("earlier", F.substring("filter_order", F.lit(1), F.col("step") - 1))
    )

    def reached(group: Column) -> Column:
        return F.call_function("translate", group["failed"], F.col("earlier"), F.lit("")) == group["failed"]

    def fails(group: Column) -> Column:
        return F.contains(group["failed"], F.col("own"))

    def total(which, value=lambda group: group["docs"]) -> Column:
        return F.aggregate(F.filter("groups", which), F.lit(0).cast("long"), lambda s, g: s + value(g).cast("long"))

    def removed(group: Column) -> Column:
        return fails(group) & reached(group)

    every_order = factorial(len(filters))
    return steps.select(
        "part",
        "filter_order",
        "step",
        total(lambda g: reached(g) & ~fails(g)).alias("kept"),
        total(removed).alias("removed"),
        total(lambda g: fails(g) & ~reached(g)).alias("redundant"),
        total(lambda g: g["failed"] == F.col("own")).alias("unique_fails"),
        total(removed, lambda g: g["good"]).alias("good_lost"),
        total(removed, lambda g: g["toxic"]).alias("toxic_lost"),
        # Each of a document's failed filters is the first of them in an equal share of all orders.
        total(fails, lambda g: g["docs"] * every_order / F.length(g["failed"])).alias("shapley"),
    )

