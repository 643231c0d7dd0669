"""Hand-worked fixtures for cleaning, recency, ties, bins, rounding and labels."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from custvalue.operators import cleaning, reports, scoring, segments, slicers
from custvalue.schemas import RAW_LINES, SCORES

NAN = float("nan")
DATE = "12/1/2010 8:26"


def _raw(spark, rows):
    return spark.createDataFrame(
        [(inv, "85123A", "WHITE HANGING HEART", qty, date, price, cust, country) for inv, qty, date, price, cust, country in rows],
        RAW_LINES,
    )


@pytest.fixture()
def cleaning_rows(spark):
    # Thirteen lines, one per cleaning case (made up for the test).
    rows = [
        ("1001", 6, DATE, 2.55, 1.0, "UK"),
        ("1001", 6, DATE, 2.55, 1.0, "UK"),
        ("1002", 2, DATE, 5.00, None, "UK"),
        ("1003", -1, DATE, 2.55, 1.0, "UK"),
        ("1004", 0, DATE, 2.55, 1.0, "UK"),
        ("1005", 3, DATE, 0.00, 1.0, "UK"),
        ("1006", 3, DATE, -1.00, 1.0, "UK"),
        ("C1007", 4, DATE, 1.25, 2.0, "UK"),
        ("c1008", 1, DATE, 10.00, 2.0, "UK"),
        (None, 1, DATE, 3.00, 2.0, "UK"),
        ("1009", None, DATE, 1.00, 3.0, "UK"),
        ("1010", 1, DATE, NAN, 3.0, "UK"),
        ("1011", 1, DATE, 7.50, 3.0, "UK"),
    ]
    return _raw(spark, rows)


def test_funnel_counts_each_rule_in_order(cleaning_rows):
    rows = cleaning.cleaning_funnel(cleaning_rows).orderBy("step").collect()
    assert [r.rows_left for r in rows] == [13, 12, 9, 6, 5]
    assert [r.rows_removed for r in rows] == [0, 1, 3, 3, 1]
    assert rows[-1].rule == "cancelled"
    assert sum(r.rows_removed for r in rows) == 8
    assert math.isclose(sum(r.pct_removed for r in rows), 800 / 13)


def test_rejected_and_clean_partition_the_input(cleaning_rows):
    clean = cleaning.clean_lines(cleaning_rows)
    rejected = cleaning.rejected_lines(cleaning_rows)
    assert clean.count() + rejected.count() == 13
    by_rule = {r.rule: r["count"] for r in rejected.groupBy("rule").count().collect()}
    assert by_rule == {"no_customer": 1, "non_positive_quantity": 3, "non_positive_price": 3, "cancelled": 1}


def test_customer_totals_keep_null_invoice_revenue(cleaning_rows):
    totals = scoring.customer_totals(cleaning.clean_lines(cleaning_rows))
    got = {r.CustomerID: (r.Frequency, r.Monetary) for r in totals.collect()}
    assert got == {1: (1, Decimal("30.6000")), 2: (1, Decimal("13.0000")), 3: (1, Decimal("7.5000"))}
    from_raw = scoring.customer_totals_from_raw(cleaning_rows)
    assert {r.CustomerID: (r.Frequency, r.Monetary) for r in from_raw.collect()} == got


def test_equal_recencies_fail_scoring(cleaning_rows):
    with pytest.raises(scoring.ScoringError):
        scoring.score_raw_lines(cleaning_rows).collect()


def test_part_day_recency_counts_whole_24_hour_periods(spark):
    rows = [("1", 1, "12/8/2011 18:00", 1.0, 1.0, "UK"), ("2", 1, "12/9/2011 12:50", 1.0, 2.0, "UK")]
    metrics = scoring.customer_metrics(cleaning.clean_lines(_raw(spark, rows)))
    got = {r.CustomerID: r.Recency for r in metrics.collect()}
    assert got == {1: 1, 2: 1}


def test_snapshot_ignores_dropped_lines(spark):
    rows = [("1", 1, "12/8/2011 18:00", 1.0, 1.0, "UK"), ("C2", 1, "12/20/2011 9:00", 1.0, 2.0, "UK")]
    snap = scoring.snapshot_date(cleaning.clean_lines(_raw(spark, rows))).first()
    assert snap.last_clean_invoice == dt.datetime(2011, 12, 8, 18, 0)
    assert snap.snapshot_date == dt.datetime(2011, 12, 9, 18, 0)


def test_bad_date_fails_only_on_kept_lines(spark):
    dropped = [("1", 1, DATE, 1.0, 1.0, "UK"), ("2", 1, "12/2/2010 9:00", 2.0, 2.0, "UK"), ("3", -1, "yesterday", 1.0, 3.0, "UK")]
    assert cleaning.clean_lines(_raw(spark, dropped)).count() == 2
    kept = dropped + [("4", 1, "13/45/2010 9:00", 1.0, 4.0, "UK")]
    with pytest.raises(Exception):
        cleaning.clean_lines(_raw(spark, kept)).collect()


# Eight customers whose bin sizes are 2, 1, 2, 1, 2 (made up for the test).
EIGHT = [
    (1, 1, 9, "5000.00"),
    (2, 5, 1, "20.00"),
    (3, 10, 2, "999.99"),
    (4, 30, 2, "1000.00"),
    (5, 30, 1, "50.00"),
    (6, 90, 4, "50.00"),
    (7, 200, 7, "4999.99"),
    (8, 365, 1, "1500.00"),
]
EXPECTED = {
    1: ("555", "Champions", "Reward & Upsell", "High Value"),
    2: ("511", "Recent Customers", "Standard Newsletter", "Low Value"),
    3: ("433", "Loyal Customers", "Loyalty Program", "Low Value"),
    4: ("333", "Potential Loyalists", "Email Re-activation", "Mid Value"),
    5: ("311", "Others", "Standard Newsletter", "Low Value"),
    6: ("242", "At Risk", "Immediate Re-engagement Campaign", "Low Value"),
    7: ("155", "At Risk", "Immediate Re-engagement Campaign", "Mid Value"),
    8: ("124", "About to Sleep", "Email Re-activation", "Mid Value"),
}


@pytest.fixture()
def eight(spark):
    metrics = spark.createDataFrame(
        [(c, r, f, Decimal(m)) for c, r, f, m in EIGHT], "CustomerID bigint, Recency int, Frequency int, Monetary decimal(38,4)"
    )
    return segments.add_segments(scoring.score_table(scoring.add_scores(metrics)))


def test_scoring_fixture_bins_ties_and_labels(eight):
    got = {r.CustomerID: (r.RFM_Segment, r.Segment, r.RecommendedAction, r.RevenueTier) for r in eight.collect()}
    assert got == EXPECTED


def test_scoring_fixture_reports(spark, eight):
    kpi = reports.kpi_summary(eight).first()
    assert (kpi.Total_Customers, kpi.Total_Revenue, kpi.Avg_Orders_Per_Customer, kpi.Avg_Customer_Revenue) == (
        8, "£13,619.98", 3.4, 1702.5,
    )
    top = [r.CustomerID for r in reports.top_at_risk(eight).collect()]
    assert top == [7, 6]
    states = spark.createDataFrame([(1, None, None), (2, ["Champions"], None)], "state_id bigint, segments array<string>, tiers array<string>")
    view = eight.withColumn("Monetary", F.col("Monetary").cast("decimal(12,2)"))
    measures = {r.state_id: r for r in slicers.slicer_measures(view, states).collect()}
    assert measures[1].at_risk_revenue == Decimal("5049.99") and measures[1].pct_at_risk == 0.25
    assert measures[2].at_risk_revenue == Decimal("5049.99") and measures[2].pct_at_risk == 2.0


def test_rank_uses_unrounded_revenue_and_tier_uses_rounded(spark):
    metrics = spark.createDataFrame(
        [(1, 1, 1, Decimal("10.004")), (2, 2, 1, Decimal("10.001")), (3, 3, 1, Decimal("999.996")),
         (4, 4, 1, Decimal("1.0")), (5, 5, 1, Decimal("2.0"))],
        "CustomerID bigint, Recency int, Frequency int, Monetary decimal(38,4)",
    )
    scored = segments.add_segments(scoring.score_table(scoring.add_scores(metrics)))
    got = {r.CustomerID: r for r in scored.collect()}
    assert got[2].M_Score < got[1].M_Score
    assert got[1].Monetary == got[2].Monetary == Decimal("10.00")
    assert got[3].Monetary == Decimal("1000.00") and got[3].RevenueTier == "Mid Value"


def test_rounding_modes(spark):
    from custvalue.functions.money import format_pounds, ratio_half_up, round_half_even

    row = spark.range(1).select(
        round_half_even(F.lit(Decimal("0.125")), 2).alias("even"),
        ratio_half_up(F.lit(Decimal("0.125")), F.lit(1), 2).alias("up"),
        format_pounds(F.lit(Decimal("1234.125")), 2).alias("text"),
        ratio_half_up(F.lit(-5), F.lit(2), 0).alias("neg"),
    ).first()
    assert row.even == Decimal("0.12") and row.up == Decimal("0.13")
    assert row.text == "£1,234.13" and row.neg == Decimal("-3")


def test_score_cube_rule_counts(spark):
    cube = spark.createDataFrame(
        [(r, f, m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)], "R_Score int, F_Score int, M_Score int"
    ).withColumn("Monetary", F.lit(0))
    labelled = segments.add_segments(cube)
    seg = {r.Segment: r["count"] for r in labelled.groupBy("Segment").count().collect()}
    act = {r.RecommendedAction: r["count"] for r in labelled.groupBy("RecommendedAction").count().collect()}
    assert seg == {
        "Champions": 10, "Loyal Customers": 20, "Potential Loyalists": 9, "Recent Customers": 10, "Promising": 10,
        "Need Attention": 6, "About to Sleep": 24, "At Risk": 24, "Hibernating": 4, "Lost": 4, "Others": 4,
    }
    assert act == {
        "Immediate Re-engagement Campaign": 30, "Reward & Upsell": 10, "Loyalty Program": 20,
        "Email Re-activation": 21, "Standard Newsletter": 44,
    }
    assert labelled.where(F.col("SegmentPriority") == 9).count() == 0


def test_null_scores_fall_through_to_later_rules(spark):
    rows = spark.createDataFrame([(None, 5, 5, None)], "R_Score int, F_Score int, M_Score int, Monetary decimal(12,2)")
    got = segments.add_segments(rows).first()
    assert (got.Segment, got.SegmentPriority, got.RecommendedAction, got.RevenueTier) == (
        "Others", 12, "Standard Newsletter", "Low Value",
    )


def test_constraint_report(spark):
    scores = spark.createDataFrame(
        [(1, 1, 1, Decimal("1.00"), 1, 1, 1, 3, "111"), (1, 1, 1, Decimal("1.00"), 1, 1, 1, 3, "111"),
         (2, 2, 2, Decimal("2.00"), None, 1, 1, 3, "111")],
        SCORES,
    )
    from custvalue.operators.constraints import scores_constraints

    got = {r.check: r.violations for r in scores_constraints(scores).collect()}
    assert got["primary_key"] == 1 and got["not_null:R_Score"] == 1 and got["not_null:Monetary"] == 0
    assert len(got) == 10
