"""Dashboard slicers: which segment-view rows each saved selection keeps.

A selection (``state_id``, ``segments``, ``tiers``) keeps a row when its
Segment is one of the selected labels (an empty or missing list selects all)
and its RevenueTier is one of the selected tiers (likewise). Labels match
exactly, case and spaces counting, and a repeated label counts once.

Instead of testing every row against every selection, each selection is
expanded into the (Segment, RevenueTier) cells it accepts; a missing list
expands to every label the rules can produce. Measures aggregate the view to
these few dozen cells first and join only them to the selections.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custvalue.operators.segments import (
    DEFAULT_TIER,
    REVENUE_TIERS,
    RISK_MEASURE_SEGMENTS,
    segment_priorities,
)
from custvalue.functions.money import format_pounds, safe_divide


def _choices(selected: Column, everything: list[str]) -> Column:
    chosen = F.array_distinct(selected)
    return F.when(
        selected.isNull() | (F.size(selected) == 0),
        F.array(*[F.lit(v) for v in everything]),
    ).otherwise(chosen)


def all_segment_labels() -> list[str]:
    return [label for label, _ in segment_priorities()]


def all_tier_labels() -> list[str]:
    return [label for _, label in REVENUE_TIERS] + [DEFAULT_TIER]


def expand_states(states: DataFrame, *, use_segments: bool = True) -> DataFrame:
    """(state_id, Segment, RevenueTier) for every pair a selection accepts.

    With ``use_segments=False`` the segment selection is ignored (tier only).
    """
    seg = (
        _choices(F.col("segments"), all_segment_labels())
        if use_segments
        else F.array(*[F.lit(v) for v in all_segment_labels()])
    )
    tiers = _choices(F.col("tiers"), all_tier_labels())
    return states.select("state_id", F.explode(seg).alias("Segment"), tiers.alias("_tiers")).select(
        "state_id", "Segment", F.explode("_tiers").alias("RevenueTier")
    )


def slice_by_labels(view: DataFrame, segments: Sequence[str] = (), tiers: Sequence[str] = ()) -> DataFrame:
    """The view rows with one of these segments and one of these revenue tiers; an empty list does not filter."""
    for column, labels in (("Segment", segments), ("RevenueTier", tiers)):
        if labels:
            view = view.where(F.col(column).isin(list(labels)))
    return view


def sliced_rows(view: DataFrame, states: DataFrame, *, use_segments: bool = True) -> DataFrame:
    """Every (state_id, view row) pair where the selection keeps the row."""
    return view.join(expand_states(states, use_segments=use_segments), ["Segment", "RevenueTier"])


def sliced_segments(view: DataFrame, states: DataFrame) -> DataFrame:
    """One row per selection and kept view row: state_id, CustomerID, Segment, RevenueTier."""
    return sliced_rows(view, states).select("state_id", "CustomerID", "Segment", "RevenueTier")


def _cells(view: DataFrame) -> DataFrame:
    """Totals of every (Segment, RevenueTier) cell."""
    return view.groupBy("Segment", "RevenueTier").agg(
        F.sum("Monetary").alias("revenue"),
        F.count("Monetary").alias("priced_rows"),
        F.count("CustomerID").alias("customer_rows"),
        F.count(F.lit(1)).alias("all_rows"),
    )


def _distinct_customers(view: DataFrame, states: DataFrame) -> DataFrame:
    """Customers of every selection, one with rows in several cells counting once.

    Customers are counted by the set of cells that they lie in, and the selections meet these few sets.
    """
    cells = F.array_sort(F.collect_set(F.struct("Segment", "RevenueTier"))).alias("cells")
    sets = (
        view.where(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID")
        .agg(cells)
        .groupBy("cells")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    by_cell = sets.select("cells", "customers", F.inline("cells"))
    chosen = sliced_rows(by_cell, states).select("state_id", "cells", "customers").distinct()
    return chosen.groupBy("state_id").agg(F.sum("customers").alias("total_customers"))


def slicer_measures(view: DataFrame, states: DataFrame) -> DataFrame:
    """The five dashboard measures for every selection.

    At-risk revenue and the at-risk share's numerator replace the segment
    selection by the at-risk set and keep the tier selection, as a measure's
    own filter replaces the slicer on the same field. The share can exceed 1.
    """
    cells = _cells(view)
    # A mean of decimals would be cut to six places.
    mean_revenue = F.try_divide(F.sum("revenue").cast("double"), F.sum("priced_rows"))
    main = sliced_rows(cells, states).groupBy("state_id").agg(
        F.sum("revenue").alias("total_revenue"),
        mean_revenue.alias("avg_customer_revenue"),
        F.sum("all_rows").alias("_rows"),
    )
    main = main.join(_distinct_customers(view, states), "state_id", "left")
    risky = cells.where(F.col("Segment").isin(list(RISK_MEASURE_SEGMENTS)))
    risk = (
        sliced_rows(risky, states, use_segments=False)
        .groupBy("state_id")
        .agg(F.sum("revenue").alias("_risk_revenue"), F.sum("all_rows").alias("_risk_rows"))
    )
    zero = F.lit(0).cast("decimal(22,2)")
    out = states.select("state_id").join(main, "state_id", "left").join(risk, "state_id", "left")
    return out.select(
        "state_id",
        F.coalesce(F.col("total_revenue").cast("decimal(22,2)"), zero).alias("total_revenue"),
        F.coalesce(F.col("total_customers"), F.lit(0)).cast("bigint").alias("total_customers"),
        F.col("avg_customer_revenue"),
        F.coalesce(F.col("_risk_revenue").cast("decimal(22,2)"), zero).alias("at_risk_revenue"),
        safe_divide(F.coalesce(F.col("_risk_rows"), F.lit(0)), F.col("_rows")).alias("pct_at_risk"),
    )


def kpi_cards(view: DataFrame, states: DataFrame) -> DataFrame:
    """The four dashboard cards for every selection, formatted; a selection without revenue has no mean."""
    mean = F.col("avg_customer_revenue").cast("decimal(24,6)")
    return slicer_measures(view, states).select(
        "state_id",
        format_pounds("total_revenue", 0).alias("total_revenue"),
        "total_customers",
        format_pounds(mean, 2).alias("avg_customer_revenue"),
        format_pounds("at_risk_revenue", 2).alias("at_risk_revenue"),
    )


def revenue_by_segment(view: DataFrame, states: DataFrame) -> DataFrame:
    """Revenue of each segment in every selection (the bar chart)."""
    revenue = F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)").alias("Revenue")
    return sliced_rows(_cells(view), states).groupBy("state_id", "Segment").agg(revenue)


def segment_counts(view: DataFrame, states: DataFrame) -> DataFrame:
    """Customers per selection and segment, and their share of the selection (the donut)."""
    from pyspark.sql import Window

    counts = (
        sliced_rows(_cells(view), states)
        .groupBy("state_id", "Segment")
        .agg(F.sum("customer_rows").alias("customers"))
    )
    per_state = Window.partitionBy("state_id")
    return counts.select(
        "state_id",
        "Segment",
        F.col("customers").cast("bigint"),
        safe_divide(F.col("customers"), F.sum("customers").over(per_state)).alias("share"),
    )


def segment_revenue_share(view: DataFrame, states: DataFrame) -> DataFrame:
    """Revenue per selection and segment over the unfiltered total revenue."""
    cells = _cells(view)
    total = cells.agg(F.sum("revenue")).scalar()
    per_segment = (
        sliced_rows(cells, states)
        .groupBy("state_id", "Segment")
        .agg(F.coalesce(F.sum("revenue"), F.lit(0)).alias("_revenue"))
    )
    return per_segment.select(
        "state_id", "Segment", safe_divide(F.col("_revenue"), total).alias("revenue_share")
    )
