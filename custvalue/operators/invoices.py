"""One row per customer, invoice and time: the compact table behind metrics, histories and later revenue.

Raw lines are read once. They are combined by customer, invoice and date text before any date is parsed, so each
date text of an invoice is parsed once, and everything that follows works on far fewer rows than the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custvalue.functions.parsing import (
    INVOICE_DATE_FORMAT,
    customer_id_long,
    line_total,
    parse_invoice_date,
    price_decimal,
)
from custvalue.operators.cleaning import passes_scoring_rules

KEYS = ["CustomerID", "InvoiceNo", "InvoiceDate"]


def customer_invoices(raw: DataFrame, date_format: str = INVOICE_DATE_FORMAT) -> DataFrame:
    """Clean lines of ``raw`` as (CustomerID, InvoiceNo, InvoiceDate, lines, revenue).

    Repeated lines each count. A null InvoiceNo is a value of its own. A kept line whose date does not parse fails
    the job.
    """
    kept = raw.where(passes_scoring_rules()).select(
        customer_id_long("CustomerID").alias("CustomerID"),
        "InvoiceNo",
        F.col("InvoiceDate").alias("date_text"),
        line_total("Quantity", price_decimal("UnitPrice")).alias("total"),
    )
    by_text = kept.groupBy("CustomerID", "InvoiceNo", "date_text").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total").alias("revenue")
    )
    return combined(by_text.withColumn("InvoiceDate", parse_invoice_date("date_text", date_format)))


def invoices_of(clean: DataFrame) -> DataFrame:
    """The same table from lines that are clean and typed already."""
    return clean.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("lines"), F.sum("TotalPrice").alias("revenue"))


def combined(invoices: DataFrame) -> DataFrame:
    """Rows of one customer, invoice and time added up."""
    return invoices.groupBy(*KEYS).agg(
        F.sum("lines").alias("lines"), F.sum("revenue").cast("decimal(38,4)").alias("revenue")
    )


def totals_of_invoices(invoices: DataFrame) -> DataFrame:
    """Per customer: LastPurchaseDate, Frequency (distinct non-null invoices) and Monetary."""
    by_invoice = invoices.groupBy("CustomerID", "InvoiceNo").agg(
        F.max("InvoiceDate").alias("last"), F.sum("revenue").alias("revenue")
    )
    return by_invoice.groupBy("CustomerID").agg(
        F.max("last").alias("LastPurchaseDate"),
        F.count("InvoiceNo").cast("int").alias("Frequency"),
        F.sum("revenue").cast("decimal(38,4)").alias("Monetary"),
    )
