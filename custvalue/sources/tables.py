"""Readers for the stored tables, always with an explicit schema.

An explicit schema means no inference pass over the data and a clear error
when a file does not carry a column the jobs rely on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custvalue.schemas import FEED, RAW_LINES, SCORES, SLICER_STATES
from custvalue.sources.records import read_csv_text

EXPORT_ENCODING = "ISO-8859-1"


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw invoice lines (Parquet), typed by :data:`custvalue.schemas.RAW_LINES`."""
    return spark.read.schema(RAW_LINES).parquet(path)


def read_lines(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    """Raw invoice lines from Parquet, or from the CSV export (quoted fields may hold line breaks)."""
    if file_format == "csv":
        return read_csv_lines(spark, path, multiline=True)
    if file_format != "parquet":
        raise ValueError(f"invoice lines are csv or parquet, not {file_format}")
    return read_invoice_lines(spark, path)


def read_as_stored(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    """A table with the columns that its files have now; those of a CSV export are all text."""
    if file_format == "csv":
        return read_csv_text(spark, path, EXPORT_ENCODING)
    return spark.read.format(file_format).load(path)


def read_scored_customers(spark: SparkSession, path: str) -> DataFrame:
    """A stored score table (Parquet), typed by :data:`custvalue.schemas.SCORES`."""
    return spark.read.schema(SCORES).parquet(path)


def read_slicer_states(spark: SparkSession, path: str) -> DataFrame:
    """Dashboard slicer selections (Parquet)."""
    return spark.read.schema(SLICER_STATES).parquet(path)


def read_invoice_feed(spark: SparkSession, path: str) -> DataFrame:
    """Feed records as stored rows: one row per CSV record of a delivered file."""
    return spark.read.schema(FEED).parquet(path)


NULL_TOKENS = ("NA", "N/A", "NULL", "NaN", "nan", "null", "None")


def read_export_text(spark: SparkSession, path: str, null_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """A CSV export with the columns of its own header, all as text; empty fields and null tokens are null."""
    text = read_csv_text(spark, path, EXPORT_ENCODING)
    fields = [F.col(f"`{name}`") for name in text.columns]
    return text.select(
        *(F.when(~field.isin("", *null_tokens), field).alias(name) for field, name in zip(fields, text.columns, strict=True))
    )


def typed_export(text: DataFrame) -> DataFrame:
    """The raw invoice lines in an export read as text; columns that it lacks are null."""
    found = {name: F.col(name) for name in set(text.columns) & set(RAW_LINES.names)}
    return text.select(
        *(found.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name) for field in RAW_LINES.fields)
    )


def read_csv_lines(
    spark: SparkSession,
    path: str,
    *,
    encoding: str = EXPORT_ENCODING,
    multiline: bool = False,
    null_tokens: tuple[str, ...] = NULL_TOKENS,
) -> DataFrame:
    """Read raw invoice lines from a Latin-1 CSV export with a header.

    Every field is read as text, the null tokens are turned into nulls, and the
    columns are then cast to the raw types (Quantity bigint, UnitPrice and
    CustomerID double). ``multiline`` allows line breaks inside quoted fields;
    it takes another pass over the files, so it is opt-in.
    """
    from custvalue.schemas import RAW_TEXT

    if multiline:
        text = read_csv_text(spark, path, encoding, RAW_TEXT.names)
    else:
        reader = spark.read.options(header=True, encoding=encoding, quote='"', escape='"', mode="PERMISSIVE")
        text = reader.schema(RAW_TEXT).csv(path)
    cleaned = [
        F.when(F.col(c).isin(*null_tokens) | (F.col(c) == ""), None)
        .otherwise(F.col(c))
        .alias(c)
        for c in text.columns
    ]
    text = text.select(*cleaned)
    return text.select(
        "InvoiceNo",
        "StockCode",
        "Description",
        F.col("Quantity").cast("bigint").alias("Quantity"),
        "InvoiceDate",
        F.col("UnitPrice").cast("double").alias("UnitPrice"),
        F.col("CustomerID").cast("double").alias("CustomerID"),
        "Country",
    )
