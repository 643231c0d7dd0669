"""Reports over the segment view: distribution, headline figures, at-risk lists, charts.

Report figures are rounded half away from zero on exact values (integer
division, see :func:`custvalue.functions.money.ratio_half_up`), and money is
formatted as ``£1,234.50``. Every report is one aggregate or one top-k over
the view, which Catalyst inlines into the scan of the score table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custvalue.functions.money import format_pounds, ratio_half_up
from custvalue.operators.segments import AT_RISK_SEGMENTS, RISK_MEASURE_SEGMENTS


def segment_distribution(view: DataFrame) -> DataFrame:
    """Per segment: rows, percentage of all rows (2 dp), mean revenue (2 dp), recency (0 dp),
    frequency (1 dp); in priority order."""
    grouped = view.groupBy("Segment", "SegmentPriority").agg(
        F.count(F.lit(1)).alias("CustomerCount"),
        F.sum("Monetary").alias("_m_sum"),
        F.count("Monetary").alias("_m_n"),
        F.sum("Recency").alias("_r_sum"),
        F.count("Recency").alias("_r_n"),
        F.sum("Frequency").alias("_f_sum"),
        F.count("Frequency").alias("_f_n"),
    )
    # One row per segment label (at most a dozen), so the total over all groups is tiny.
    everyone = F.sum("CustomerCount").over(Window.partitionBy())
    return grouped.select(
        "Segment",
        "SegmentPriority",
        F.col("CustomerCount").cast("bigint"),
        ratio_half_up(F.col("CustomerCount") * 100, everyone, 2).cast("double").alias("Percentage"),
        ratio_half_up("_m_sum", "_m_n", 2).cast("double").alias("Avg_Monetary"),
        ratio_half_up("_r_sum", "_r_n", 0).cast("double").alias("Avg_Recency"),
        ratio_half_up("_f_sum", "_f_n", 1).cast("double").alias("Avg_Frequency"),
    ).orderBy("SegmentPriority").drop("SegmentPriority")


def kpi_summary(view: DataFrame) -> DataFrame:
    """Distinct customers, formatted total revenue, mean orders (1 dp) and mean revenue (2 dp)."""
    agg = view.agg(
        F.count_distinct("CustomerID").alias("Total_Customers"),
        F.sum("Monetary").alias("_m_sum"),
        F.count("Monetary").alias("_m_n"),
        F.sum("Frequency").alias("_f_sum"),
        F.count("Frequency").alias("_f_n"),
    )
    return agg.select(
        F.col("Total_Customers").cast("bigint"),
        format_pounds("_m_sum", 2).alias("Total_Revenue"),
        ratio_half_up("_f_sum", "_f_n", 1).cast("double").alias("Avg_Orders_Per_Customer"),
        ratio_half_up("_m_sum", "_m_n", 2).cast("double").alias("Avg_Customer_Revenue"),
    )


def _by_revenue(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("Monetary").desc_nulls_last(), F.col("CustomerID").asc())


def top_at_risk(view: DataFrame, k: int = 10, segments=AT_RISK_SEGMENTS) -> DataFrame:
    """The ``k`` highest-revenue at-risk rows with formatted revenue (a top-k, not a sort)."""
    chosen = _by_revenue(view.where(F.col("Segment").isin(list(segments)))).limit(k)
    return chosen.select(
        "CustomerID",
        "Segment",
        "Recency",
        "Frequency",
        format_pounds("Monetary", 2).alias("Revenue"),
        "RecommendedAction",
    )


def at_risk_action_list(view: DataFrame, segments=AT_RISK_SEGMENTS, keep: Sequence[str] = ()) -> DataFrame:
    """Every at-risk row with scores and action, highest revenue first. ``keep`` names columns to add in front."""
    chosen = _by_revenue(view.where(F.col("Segment").isin(list(segments))))
    return chosen.select(
        *keep, "CustomerID", "Recency", "Frequency", "Monetary", "RFM_Score", "RecommendedAction"
    )


def revenue_by_segment(view: DataFrame) -> DataFrame:
    """Revenue per segment, highest first (the bar chart)."""
    grouped = view.groupBy("Segment").agg(
        F.coalesce(F.sum("Monetary"), F.lit(0)).cast("decimal(22,2)").alias("Revenue")
    )
    return grouped.orderBy(F.col("Revenue").desc(), F.col("Segment").asc())


# Quadrant captions of the scatter chart: (recent side?, high revenue?) -> caption.
QUADRANT_DAYS = 90
QUADRANT_REVENUE = 1000


def value_quadrants(
    view: DataFrame, days: int = QUADRANT_DAYS, revenue: int = QUADRANT_REVENUE, keep: Sequence[str] = ()
) -> DataFrame:
    """Scatter points of recency against revenue, each placed in one of four quadrants.

    Right is Recency above ``days``; top is Monetary at or above ``revenue``.
    The captions reuse segment names but are not the segment rules. ``keep`` names columns to add in front.
    """
    right = F.col("Recency") > days
    top = F.col("Monetary") >= revenue
    quadrant = (
        F.when(F.col("Monetary").isNull() | F.col("Recency").isNull(), F.lit(None).cast("string"))
        .when(top & right, "Cannot Lose Them")
        .when(top, "Champions")
        .when(right, "At Risk")
        .otherwise("Lost / Hibernating")
    )
    return view.select(*keep, "CustomerID", "Recency", "Frequency", "Monetary", "Segment", quadrant.alias("Quadrant"))


def kpi_cards(view: DataFrame) -> DataFrame:
    """The four dashboard cards, formatted: total revenue in whole pounds, customers,
    mean customer revenue and at-risk revenue."""
    risky = F.col("Segment").isin(list(RISK_MEASURE_SEGMENTS))
    agg = view.agg(
        F.sum("Monetary").alias("_m_sum"),
        F.count("Monetary").alias("_m_n"),
        F.count_distinct("CustomerID").alias("total_customers"),
        F.coalesce(F.sum(F.when(risky, F.col("Monetary"))), F.lit(0)).alias("_risk"),
    )
    return agg.select(
        format_pounds(F.coalesce(F.col("_m_sum"), F.lit(0)), 0).alias("total_revenue"),
        F.col("total_customers").cast("bigint"),
        format_pounds(ratio_half_up("_m_sum", "_m_n", 2), 2).alias("avg_customer_revenue"),
        format_pounds("_risk", 2).alias("at_risk_revenue"),
    )


def dashboard_import(view: DataFrame) -> DataFrame:
    """The view with the dashboard model's field types: whole numbers, decimal number, text."""
    whole = ["CustomerID", "Recency", "Frequency", "R_Score", "F_Score", "M_Score", "RFM_Score"]
    return view.select(
        *[F.col(c).cast("bigint").alias(c) for c in whole[:3]],
        F.col("Monetary").cast("double").alias("Monetary"),
        *[F.col(c).cast("bigint").alias(c) for c in whole[3:]],
        F.col("RFM_Segment").cast("string"),
        F.col("Segment").cast("string"),
        F.col("SegmentPriority").cast("bigint"),
        F.col("RecommendedAction").cast("string"),
        F.col("RevenueTier").cast("string"),
    )


def revenue_tier_summary(segments: DataFrame) -> DataFrame:
    """Customers and rounded revenue per revenue tier."""
    return segments.groupBy("RevenueTier").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.coalesce(F.sum("Monetary"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
    )


def action_segment_crosstab(segments: DataFrame) -> DataFrame:
    """Customers per (Segment, RecommendedAction) pair that occurs."""
    return segments.groupBy("Segment", "RecommendedAction").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers")
    )


def score_cells(segments: DataFrame) -> DataFrame:
    """Customers per (R, F, M) score cell, with the labels the rules give that cell."""
    return segments.groupBy("R_Score", "F_Score", "M_Score").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.first("RFM_Segment").alias("RFM_Segment"),
        F.first("Segment").alias("Segment"),
        F.first("SegmentPriority").alias("SegmentPriority"),
        F.first("RecommendedAction").alias("RecommendedAction"),
    ).select(
        "R_Score", "F_Score", "M_Score", "RFM_Segment", "Segment", "SegmentPriority",
        "RecommendedAction", "customers",
    )


def segment_monthly_revenue(raw: DataFrame, labels: DataFrame) -> DataFrame:
    """Monthly clean revenue and customers per segment, from raw lines and (CustomerID, Segment) labels.

    Lines are summed per (customer, date text) and then per (customer, month)
    before the join, so a customer holding a large share of the lines brings
    at most one row per month to the join, and dates are parsed once per text.
    """
    from custvalue.functions.parsing import customer_id_long, line_total, parse_invoice_date, price_decimal, year_month
    from custvalue.operators.cleaning import passes_scoring_rules

    per_text = (
        raw.where(passes_scoring_rules())
        .groupBy(customer_id_long("CustomerID").alias("CustomerID"), F.col("InvoiceDate").alias("_text"))
        .agg(F.sum(line_total("Quantity", price_decimal("UnitPrice"))).alias("_revenue"))
    )
    per_month = per_text.groupBy("CustomerID", year_month(parse_invoice_date("_text")).alias("YearMonth")).agg(
        F.sum("_revenue").alias("_revenue")
    )
    return (
        per_month.join(labels, "CustomerID")
        .groupBy("YearMonth", "Segment")
        .agg(F.sum("_revenue").alias("revenue"), F.count(F.lit(1)).cast("bigint").alias("customers"))
    )


def revenue_deciles(metrics: DataFrame, tenths: int = 10) -> DataFrame:
    """How concentrated revenue is: customers in tenths by revenue, the top tenth first.

    Customers are placed by their exact global position in (unrounded
    Monetary, CustomerID) order and binned with the same equal-frequency rule
    as the scores; decile 1 holds the highest revenues. Per decile: customers,
    revenue, its share of all revenue and the cumulative share of deciles 1..d.
    """
    from custvalue.operators.ranking import quantile_bin, row_position

    n = metrics.count()
    ranked = row_position(metrics.select("CustomerID", "Monetary"), ["Monetary", "CustomerID"], "_pos", n_rows=n)
    binned = ranked.withColumn("decile", (F.lit(tenths + 1) - quantile_bin("_pos", n, tenths)).cast("int"))
    per = binned.groupBy("decile").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum("Monetary").cast("decimal(38,4)").alias("revenue"),
    )
    # At most ten rows: shares over the whole (tiny) table.
    everything = Window.partitionBy()
    upto = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("revenue").over(everything)
    return per.select(
        "decile",
        "customers",
        "revenue",
        F.coalesce(F.try_divide(F.col("revenue").cast("double"), total.cast("double")), F.lit(0.0)).alias("revenue_share"),
        F.coalesce(
            F.try_divide(F.sum("revenue").over(upto).cast("double"), total.cast("double")), F.lit(0.0)
        ).alias("cumulative_share"),
    ).orderBy("decile")


def score_boundaries(scores: DataFrame) -> DataFrame:
    """What each score means in real values: per metric and score, customers and the value range.

    One row per (metric, score) that occurs, for Recency, Frequency and
    Monetary (as published, rounded): customers, min_value and max_value.
    """
    pairs = F.array(
        *[
            F.struct(
                F.lit(metric).alias("metric"),
                F.col(score).cast("int").alias("score"),
                F.col(metric).cast("double").alias("value"),
            )
            for metric, score in (("Recency", "R_Score"), ("Frequency", "F_Score"), ("Monetary", "M_Score"))
        ]
    )
    long = scores.select(F.inline(pairs))
    return long.groupBy("metric", "score").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
