"""Small made-up tables with the cases that every text operator must handle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, kept boolean"

TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "two  words\n",
    "The quick brown fox, the quick brown fox. " * 30,
    "x" * 50_000,
    "<|endoftext|> ▁ <s> é ñ 中文 😀 ﬁ \x0c\x1c end",
    "The quick brown fox, the quick brown fox. " * 30,
    "Ünïcode  runs   of    spaces \n \n and lines\r\n",
]


def documents(spark: SparkSession, texts: list[str | None] = TEXTS) -> DataFrame:
    """Ids from 0, then a repeated row and rows with a null id; two columns have names that operators use."""
    rows = [(i, text, "en", None, None, "mine", None) for i, text in enumerate(texts)]
    rows += [rows[-1], (None, "no id", None, None, None, None, True), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
