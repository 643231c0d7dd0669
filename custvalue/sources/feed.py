"""Delivered invoice CSV files: read, number, validate and type their records.

Files land under a folder (``incoming/yyyy/MM/dd/lines-*.csv``), are Latin-1,
start with a header line and quote fields that contain a comma, quote, line
break or edge space (inner quotes doubled). They hold a few hundred records
each, so every file is read as one value and cut into records there. That
keeps each record's text for the quarantine and its number in the file, also
next to empty or malformed records, and needs no sorting. The fields are read
with an explicit schema.

Arrival time is the file's modification time: the moment it landed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custvalue.functions.parsing import line_total, try_parse_invoice_date, utc_instant_as_ntz
from custvalue.schemas import PRICE, RAW_COLUMNS

# Field text read as missing, besides the empty field.
NULL_TOKENS = ("NA", "N/A", "NULL", "NaN", "nan", "null", "None")

# Never present in the data: turns off the reader's own null handling (done by NULL_TOKENS).
_NO_NULL_VALUE = "\u0001"

REASONS = ("field_count", "bad_date", "bad_quantity", "bad_price", "bad_customer")

_INTEGER = r"^[+-]?[0-9]+$"
# No digit but 0 after the fourth decimal.
_FOUR_DECIMALS = r"^[^.]*(\.[0-9]{0,4}0*)?$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

FEED_LINE_COLUMNS = ["file_name", "line_no", *RAW_COLUMNS]


_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# The source remembers every path that it has read for this long, and reads files up to this age.
_FILE_MEMORY = "36500d"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# A field is quoted text, plain text, or both after each other; possessive, so that long fields need no stack.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+[^,\n]*+'
_RECORD = rf"(?!\z){_FIELD}(?:,{_FIELD})*+(?:\n|\z)"


def _file_options(reader):
    return reader.format("binaryFile").schema(_FILE_SCHEMA).option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every delivered file under ``folder``: file_name, arrived_at, line_no, record."""
    return split_records(_file_options(spark.read).load(folder), folder)


def read_feed_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same records, streamed as files land. A path is read once, however late it comes or comes again.

    Spark looks up the files of every micro-batch in tasks, by default one for each file. Feed files are small and many,
    so the session is set to one such task for each core. It keeps the setting, which the source reads as long as it runs.
    """
    spark.conf.set(_LISTING_TASKS, min(int(spark.conf.get(_LISTING_TASKS)), spark.sparkContext.defaultParallelism))
    reader = _file_options(spark.readStream).option("maxFileAge", _FILE_MEMORY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return split_records(reader.load(folder), folder)


def _relative(path: Column, folder: str) -> Column:
    tail = folder.rstrip("/").split(":", 1)[-1].lstrip("/")
    return F.regexp_extract(path, "/" + re.escape(tail) + "/(.*)$", 1)


def split_records(files: DataFrame, folder: str) -> DataFrame:
    """Cut files into records. The header is record 1 and left out, so data records start at 2."""
    # Chosen first, so that name and time are worked out for each file, not for each record.
    texts = files.select(
        _relative(F.col("path"), folder).alias("file_name"),
        utc_instant_as_ntz(F.col("modificationTime")).alias("arrived_at"),
        F.decode("content", "ISO-8859-1").alias("text"),
    )
    records = F.posexplode(F.regexp_extract_all("text", F.lit(_RECORD), F.lit(0))).alias("position", "record")
    return (
        texts.select("file_name", "arrived_at", records)
        .where("position > 0")
        .select(
            "file_name",
            "arrived_at",
            (F.col("position") + 1).alias("line_no"),
            F.regexp_replace("record", r"\r?\n\z", "").alias("record"),
        )
    )


def field_count(record: Column) -> Column:
    """Fields in one CSV record text: the commas between fields, plus one."""
    return F.regexp_count(F.concat(F.lit(","), record), F.lit(f",{_FIELD}"))


def _null_token(c: Column) -> Column:
    return F.when((c == "") | c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def _once(values: Column) -> Column:
    """The fields of a struct as columns that later expressions read instead of computing them again."""
    return F.inline(F.array(values))


def parse_feed(records: DataFrame) -> DataFrame:
    """Apply the parsing rules: add the eight typed columns and ``reason`` (null when good).

    Done in stages: fields, their cleaned texts, typed values, then checks.
    """
    options = {
        "quote": '"',
        "escape": '"',
        "nullValue": _NO_NULL_VALUE,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "maxCharsPerColumn": "-1",
    }
    schema = ", ".join(f"{name} string" for name in RAW_COLUMNS)
    names = ["file_name", "line_no", "arrived_at", "record"]
    fields = records.select(*names, _once(F.from_csv("record", schema, options)))
    texts = fields.select(
        *names, _once(F.struct(*[_null_token(F.col(name)).alias(name) for name in RAW_COLUMNS]))
    )
    qty, price, cust = F.col("Quantity"), F.col("UnitPrice"), F.col("CustomerID")
    values = F.struct(
        field_count(F.col("record")).alias("_fields"),
        try_parse_invoice_date("InvoiceDate").alias("_date"),
        qty.try_cast("bigint").alias("_qty"),
        price.try_cast(PRICE).alias("_price"),
        cust.try_cast("decimal(38,6)").try_cast("bigint").alias("_cust"),
    )
    checked = texts.select(*names, *RAW_COLUMNS, _once(values))
    exact = F.when(price.rlike("[eE]"), price.try_cast("double") == F.col("_price").cast("double")).otherwise(
        price.rlike(_FOUR_DECIMALS)
    )
    qty_ok = qty.isNull() | (qty.rlike(_INTEGER) & F.col("_qty").isNotNull())
    price_ok = price.isNull() | (price.rlike(_NUMBER) & F.col("_price").isNotNull() & exact)
    cust_ok = cust.isNull() | (cust.rlike(_NUMBER) & F.col("_cust").isNotNull())
    reason = (
        F.when(F.col("_fields") != len(RAW_COLUMNS), F.lit("field_count"))
        .when(F.col("_date").isNull(), F.lit("bad_date"))
        .when(~qty_ok, F.lit("bad_quantity"))
        .when(~price_ok, F.lit("bad_price"))
        .when(~cust_ok, F.lit("bad_customer"))
    )
    tagged = checked.withColumn("reason", reason)
    good = F.col("reason").isNull()
    return tagged.select(
        "file_name",
        "line_no",
        "arrived_at",
        "InvoiceNo",
        "StockCode",
        "Description",
        F.when(good, F.col("_qty")).alias("Quantity"),
        F.when(good, F.col("_date")).alias("InvoiceDate"),
        F.when(good, F.col("_price")).alias("UnitPrice"),
        F.when(good, F.col("_cust")).alias("CustomerID"),
        "Country",
        "reason",
        "record",
    )


def good_records(parsed: DataFrame) -> DataFrame:
    """Records that parse: file_name, line_no and the eight typed columns (no filtering)."""
    return parsed.where(F.col("reason").isNull()).select(*FEED_LINE_COLUMNS)


def bad_records(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: file_name, line_no, the record text and the first reason it fails."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "record", "reason")


def clean_feed_lines(good: DataFrame) -> DataFrame:
    """Good records that pass the scoring rules, typed as clean lines, with TotalPrice."""
    from custvalue.functions.parsing import is_cancelled

    keep = (
        F.col("CustomerID").isNotNull()
        & F.coalesce(F.col("Quantity") > 0, F.lit(False))
        & F.coalesce(F.col("UnitPrice") > 0, F.lit(False))
        & ~is_cancelled("InvoiceNo")
    )
    return good.where(keep).withColumn("TotalPrice", line_total("Quantity", "UnitPrice"))
