"""Who is about to leave, judged by each customer's own buying rhythm."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STAKE_DAYS = 365


def overdue_customers(invoices: DataFrame, stake_days: int = STAKE_DAYS) -> DataFrame:
    """Customers with at least two purchase days: their usual and longest gap, and whether the current one exceeds it.

    ``invoices`` is the table of :mod:`custvalue.operators.invoices`. ``revenue_at_stake`` is what the customer spent in
    the ``stake_days`` before the snapshot, one day after the latest purchase of all.
    """
    snapshot = invoices.agg(F.max("InvoiceDate") + F.expr("INTERVAL 1 DAY")).scalar()
    recent = F.col("InvoiceDate") >= snapshot - F.make_dt_interval(F.lit(stake_days))
    # One row per customer and day, so a customer's window is no longer than the days of the history.
    days = invoices.groupBy("CustomerID", F.to_date("InvoiceDate").alias("day")).agg(
        F.sum(F.when(recent, F.col("revenue"))).alias("recent_revenue")
    )
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy("CustomerID").orderBy("day")))
    found = (
        days.withColumn("gap", gap)
        .groupBy("CustomerID")
        .agg(
            F.count(F.lit(1)).cast("int").alias("purchase_days"),
            F.median("gap").cast("double").alias("typical_gap"),
            F.max("gap").alias("longest_gap"),
            F.datediff(F.to_date(snapshot), F.max("day")).alias("days_since"),
            F.coalesce(F.sum("recent_revenue"), F.lit(0)).cast("decimal(38,4)").alias("revenue_at_stake"),
        )
        .where("purchase_days >= 2")
    )
    overdue = (F.col("days_since") > F.col("longest_gap")).alias("overdue")
    return found.select(
        "CustomerID", "purchase_days", "typical_gap", "longest_gap", "days_since", overdue, "revenue_at_stake"
    )
