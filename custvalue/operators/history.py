"""Point-in-time scoring: the scores as they were at a past cutoff, how customers moved, and what they spent later.

Functions of ``invoices`` take the table of :mod:`custvalue.operators.invoices`. They read it several times, so it
should be stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custvalue.config import stable
from custvalue.functions.parsing import whole_days_between
from custvalue.operators.invoices import totals_of_invoices
from custvalue.operators.ranking import positions_within, quantile_bin_column
from custvalue.operators.scoring import score_customers, score_totals
from custvalue.operators.segments import add_segments

NEW_CUSTOMER = "New"


def _cutoff(cutoff: dt.datetime | str):
    text = cutoff.isoformat(sep=" ") if isinstance(cutoff, dt.datetime) else str(cutoff)
    return F.lit(text).cast("timestamp_ntz")


def lines_before(clean: DataFrame, cutoff: dt.datetime | str) -> DataFrame:
    """Clean lines dated strictly before ``cutoff`` (zone-less)."""
    return clean.where(F.col("InvoiceDate") < _cutoff(cutoff))


def scores_as_of(clean: DataFrame, cutoff: dt.datetime | str, *, strict: bool = True, **kw) -> DataFrame:
    """The score table computed from the clean lines before ``cutoff`` alone."""
    return score_customers(lines_before(clean, cutoff), strict=strict, **kw)


def invoices_before(invoices: DataFrame, cutoff: dt.datetime | str) -> DataFrame:
    """The rows of a customer-invoice table dated before ``cutoff``."""
    return invoices.where(F.col("InvoiceDate") < _cutoff(cutoff))


def _segments_of(invoices: DataFrame, **kw) -> DataFrame:
    return add_segments(score_totals(totals_of_invoices(invoices), **kw)).select("CustomerID", "Segment")


def segment_transitions(invoices: DataFrame, cutoff: dt.datetime | str, **kw) -> DataFrame:
    """Customers per (segment at the cutoff, segment now); ``New`` when not scored at the cutoff."""
    now = _segments_of(invoices, **kw).withColumnRenamed("Segment", "to_segment")
    then = _segments_of(invoices_before(invoices, cutoff), **kw).withColumnRenamed("Segment", "from_segment")
    moved = now.join(then, "CustomerID", "left")
    return moved.groupBy(
        F.coalesce(F.col("from_segment"), F.lit(NEW_CUSTOMER)).alias("from_segment"), "to_segment"
    ).agg(F.count(F.lit(1)).cast("bigint").alias("customers"))


def segment_lifetime_value(invoices: DataFrame, cutoff: dt.datetime | str, **kw) -> DataFrame:
    """Revenue of each segment in the months after ``cutoff``, with the segments that customers had then.

    One row for every segment and month through that of the latest invoice, months without sales included.
    ``cumulative_per_customer`` is the revenue since the cutoff for each customer of the segment.
    """
    labels = stable(_segments_of(invoices_before(invoices, cutoff), **kw))
    later = invoices.where(F.col("InvoiceDate") >= _cutoff(cutoff))
    last = later.agg(F.max("InvoiceDate")).scalar()
    months = F.sequence(*(F.trunc(end, "month").cast("date") for end in (_cutoff(cutoff), last)), F.expr("INTERVAL 1 MONTH"))
    grid = labels.groupBy("Segment").agg(F.count(F.lit(1)).alias("customers")).select("*", F.explode(months).alias("month"))
    # At most one row for each customer and month meets the labels.
    spent = (
        later.groupBy("CustomerID", F.trunc("InvoiceDate", "month").cast("date").alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
        .join(labels, "CustomerID")
        .groupBy("Segment", "month")
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    so_far = Window.partitionBy("Segment").orderBy("month")
    revenue = F.coalesce("revenue", F.lit(0).cast("decimal(38,4)")).cast("decimal(38,4)")
    return grid.join(spent, ["Segment", "month"], "left").select(
        "Segment",
        F.date_format("month", "yyyy-MM").alias("YearMonth"),
        "customers",
        F.coalesce("active_customers", F.lit(0).cast("bigint")).alias("active_customers"),
        revenue.alias("revenue"),
        (F.sum(revenue).over(so_far).cast("double") / F.col("customers")).alias("cumulative_per_customer"),
    )


def monthly_segment_counts(invoices: DataFrame, **kw) -> DataFrame:
    """Segment sizes at every month end: see :func:`monthly_segments`."""
    return (
        monthly_segments(invoices, **kw)
        .groupBy(F.date_format("month", "yyyy-MM").alias("YearMonth"), "Segment")
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    )


def segment_history(invoices: DataFrame, **kw) -> DataFrame:
    """Each customer's path through the segments: one row for every unbroken run of months in the same one."""
    monthly = stable(monthly_segments(invoices, **kw))
    own = Window.partitionBy("CustomerID").orderBy("month")
    # A customer has one label a month from the first purchase on, so a run starts where the label changes.
    starts = F.coalesce(F.lag("Segment").over(own) != F.col("Segment"), F.lit(True)).cast("int")
    runs = (
        monthly.withColumn("starts", starts)
        .withColumn("run", F.sum("starts").over(own))
        .groupBy("CustomerID", "run", "Segment")
        .agg(F.min("month").alias("first"), F.max("month").alias("last"), F.count(F.lit(1)).cast("int").alias("months"))
    )
    in_order = Window.partitionBy("CustomerID").orderBy("run")
    return runs.select(
        "CustomerID",
        "Segment",
        F.date_format("first", "yyyy-MM").alias("from_month"),
        F.date_format("last", "yyyy-MM").alias("to_month"),
        "months",
        F.lag("Segment").over(in_order).alias("previous_segment"),
        F.lead("run").over(in_order).isNull().alias("is_current"),
    )


def monthly_segments(invoices: DataFrame, bins: int = 5, **rank_kwargs) -> DataFrame:
    """Every customer's segment at every month end: all history before each cutoff scored and labelled.

    Returns CustomerID, month (its first day) and Segment, from the month of the first purchase on.

    Cutoffs are 00:00 on the first day of each month, from the month after
    the earliest clean line through the month after the latest. Instead of
    one scoring run per cutoff, every customer's monthly totals are
    accumulated once, each customer is expanded to the cutoffs after its first
    purchase, and positions are ranked within each cutoff in a single
    distributed pass. Coinciding recency edges do not fail here, and a lone
    customer gets bin 1 on every metric.
    """
    month = F.trunc("InvoiceDate", "month").cast("date")
    lines = invoices.select("CustomerID", "InvoiceNo", "InvoiceDate", "revenue", month.alias("_month"))
    # Per (customer, month): revenue, latest time and invoices first seen that month.
    first_seen = lines.groupBy("CustomerID", "InvoiceNo").agg(F.min("_month").alias("_month"))
    new_invoices = (
        first_seen.where(F.col("InvoiceNo").isNotNull())
        .groupBy("CustomerID", "_month")
        .agg(F.count(F.lit(1)).alias("_new"))
    )
    monthly = (
        lines.groupBy("CustomerID", "_month")
        .agg(F.sum("revenue").alias("_rev"), F.max("InvoiceDate").alias("_last"))
        .join(new_invoices, ["CustomerID", "_month"], "left")
    )
    # Running totals per customer over its active months (a few dozen rows per customer).
    upto = Window.partitionBy("CustomerID").orderBy("_month").rowsBetween(Window.unboundedPreceding, 0)
    following = Window.partitionBy("CustomerID").orderBy("_month")
    last_cutoff = lines.agg(F.add_months(F.max("_month"), 1)).scalar()
    running = monthly.select(
        "CustomerID",
        "_month",
        F.sum(F.coalesce("_new", F.lit(0))).over(upto).cast("int").alias("Frequency"),
        F.sum("_rev").over(upto).alias("Monetary"),
        F.max("_last").over(upto).alias("LastPurchaseDate"),
        F.coalesce(F.lead("_month").over(following), F.add_months(last_cutoff, 1)).alias("_next"),
    )
    # The state after month m holds for every cutoff from m + 1 month until the next active month.
    states = running.select(
        "CustomerID",
        "Frequency",
        "Monetary",
        "LastPurchaseDate",
        F.explode(
            F.sequence(F.add_months("_month", 1), F.least(F.col("_next"), last_cutoff), F.expr("INTERVAL 1 MONTH"))
        ).alias("cutoff"),
    )
    states = stable(states)
    per_cutoff = states.groupBy("cutoff").agg(
        F.count(F.lit(1)).alias("_n"),
        (F.max("LastPurchaseDate") + F.expr("INTERVAL 1 DAY")).alias("_snapshot"),
    )
    # One row per cutoff (months of history): small enough to broadcast.
    states = states.join(F.broadcast(per_cutoff), "cutoff").withColumn(
        "Recency", whole_days_between("LastPurchaseDate", "_snapshot")
    )
    states = stable(states)
    ranked = positions_within(states, "cutoff", ["Frequency", "CustomerID"], "_f_before", **rank_kwargs)
    ranked = positions_within(ranked, "cutoff", ["Monetary", "CustomerID"], "_m_before", **rank_kwargs)
    recency_counts = states.groupBy("cutoff", "Recency").agg(F.count(F.lit(1)).alias("_k"))
    recency_pos = positions_within(recency_counts, "cutoff", ["Recency"], "_r_before", F.col("_k"), **rank_kwargs)
    ranked = ranked.join(recency_pos.select("cutoff", "Recency", "_r_before"), ["cutoff", "Recency"])
    n = F.col("_n")
    scored = ranked.select(
        "CustomerID",
        F.add_months("cutoff", -1).alias("month"),
        (F.lit(bins + 1) - quantile_bin_column(F.col("_r_before") + 1, n, bins)).alias("R_Score"),
        quantile_bin_column(F.col("_f_before") + 1, n, bins).alias("F_Score"),
        quantile_bin_column(F.col("_m_before") + 1, n, bins).alias("M_Score"),
        F.col("Monetary"),
    )
    return add_segments(scored).select("CustomerID", "month", "Segment")


def cohort_retention(raw: DataFrame) -> DataFrame:
    """Monthly cohorts: customers by month of first clean purchase, and how many buy again later.

    One row per (CohortMonth, MonthsSince) with at least one active customer:
    customers = cohort members with a clean line in that month, cohort_size =
    members, retention = customers / cohort_size. Lines are reduced to
    distinct (customer, date text) before dates are parsed, and to distinct
    (customer, month) before any join, so a customer with many lines brings
    at most one row per month.
    """
    from custvalue.functions.parsing import customer_id_long, parse_invoice_date
    from custvalue.operators.cleaning import passes_scoring_rules

    texts = (
        raw.where(passes_scoring_rules())
        .select(customer_id_long("CustomerID").alias("CustomerID"), F.col("InvoiceDate").alias("_text"))
        .distinct()
    )
    active = texts.select(
        "CustomerID", F.trunc(parse_invoice_date("_text"), "month").cast("date").alias("_month")
    ).distinct()
    cohorts = active.groupBy("CustomerID").agg(F.min("_month").alias("_cohort"))
    offsets = active.join(cohorts, "CustomerID").select(
        "_cohort", F.months_between("_month", "_cohort").cast("int").alias("MonthsSince")
    )
    counts = offsets.groupBy("_cohort", "MonthsSince").agg(F.count(F.lit(1)).alias("customers"))
    sizes = counts.where(F.col("MonthsSince") == 0).select("_cohort", F.col("customers").alias("cohort_size"))
    # One row per cohort month: small enough to broadcast.
    return counts.join(F.broadcast(sizes), "_cohort").select(
        F.date_format("_cohort", "yyyy-MM").alias("CohortMonth"),
        "MonthsSince",
        F.col("customers").cast("bigint"),
        F.col("cohort_size").cast("bigint"),
        (F.col("customers") / F.col("cohort_size")).cast("double").alias("retention"),
    )
