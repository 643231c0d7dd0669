"""Keyed upsert of per-customer metrics, and rescoring after merged feed lines.

Spark's Parquet tables have no MERGE, so the upsert is written as the plan a
MERGE would run: the customers touched by the new lines are recomputed from
the invoice-level rows (old and new), and every other customer's row is kept
as it was. New lines are keyed by (file_name, line_no), so merging the same
files again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custvalue.operators.scoring import score_totals

CLEAN_LINE_COLUMNS = [
    "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
    "UnitPrice", "CustomerID", "Country", "TotalPrice",
]


def invoice_totals(clean: DataFrame) -> DataFrame:
    """Per (customer, invoice): latest time and exact revenue (a null invoice is its own row)."""
    return clean.groupBy("CustomerID", "InvoiceNo").agg(
        F.max("InvoiceDate").alias("LastPurchaseDate"), F.sum("TotalPrice").alias("Monetary")
    )


def metrics_from_invoices(invoices: DataFrame) -> DataFrame:
    """Per customer: LastPurchaseDate, Frequency (non-null invoices) and Monetary."""
    return invoices.groupBy("CustomerID").agg(
        F.max("LastPurchaseDate").alias("LastPurchaseDate"),
        F.count("InvoiceNo").cast("int").alias("Frequency"),
        F.sum("Monetary").cast("decimal(38,4)").alias("Monetary"),
    )


def dedupe_feed_lines(feed_lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): a redelivered or re-merged record counts once."""
    return feed_lines.dropDuplicates(["file_name", "line_no"])


def merge_metrics(current: DataFrame, base_invoices: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Upsert: customers with new lines get metrics over old and new invoices; the rest keep their row.

    ``current`` is the stored metrics table, ``base_invoices`` the invoice-level
    rows it was built from, ``feed_lines`` the new clean lines (all merged so far).
    """
    new_invoices = invoice_totals(dedupe_feed_lines(feed_lines))
    touched = new_invoices.select("CustomerID").distinct()
    combined = (
        base_invoices.join(touched, "CustomerID", "left_semi")
        .unionByName(new_invoices)
        .groupBy("CustomerID", "InvoiceNo")
        .agg(F.max("LastPurchaseDate").alias("LastPurchaseDate"), F.sum("Monetary").alias("Monetary"))
    )
    recomputed = metrics_from_invoices(combined)
    kept = current.join(touched, "CustomerID", "left_anti")
    return kept.unionByName(recomputed.select(*current.columns))


def rescore_with_feed(clean: DataFrame, feed_lines: DataFrame, **kw) -> DataFrame:
    """The score table over the export's clean lines plus the merged clean feed lines."""
    lines = clean.select(*CLEAN_LINE_COLUMNS).unionByName(
        dedupe_feed_lines(feed_lines).select(*CLEAN_LINE_COLUMNS)
    )
    from custvalue.operators.scoring import customer_totals

    return score_totals(customer_totals(lines), **kw)
