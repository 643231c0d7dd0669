"""Invariants on the real tables: partitioning never changes results, and totals add up."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from custvalue.operators import cleaning, reports, scoring, segments
from custvalue.operators.invoices import invoices_of
from custvalue.sources.tables import read_invoice_lines


def _raw(spark, data_dir, sf="sf0.01"):
    return read_invoice_lines(spark, os.path.join(data_dir, sf, "invoice_lines.parquet"))


def test_scores_do_not_depend_on_partitioning_or_bucket_size(spark, data_dir):
    raw = _raw(spark, data_dir)
    base = {tuple(r) for r in scoring.score_raw_lines(raw).collect()}
    shuffled = raw.repartition(13, F.rand(7))
    other = {tuple(r) for r in scoring.score_raw_lines(shuffled, rows_per_bucket=50).collect()}
    assert base == other


def test_both_totals_paths_agree(spark, data_dir):
    raw = _raw(spark, data_dir)
    a = {tuple(r) for r in scoring.customer_totals(cleaning.clean_lines(raw)).collect()}
    b = {tuple(r) for r in scoring.customer_totals_from_raw(raw).select("CustomerID", "LastPurchaseDate", "Frequency", "Monetary").collect()}
    assert a == b


def test_funnel_never_rises_and_partitions_the_input(spark, data_dir):
    raw = _raw(spark, data_dir, "odd")
    left = [r.rows_left for r in cleaning.cleaning_funnel(raw).orderBy("step").collect()]
    assert left == sorted(left, reverse=True)
    assert left[-1] == cleaning.clean_lines(raw).count()
    assert cleaning.rejected_lines(raw).count() + left[-1] == left[0]


def test_segments_and_tiers_add_up(spark, data_dir):
    scored = segments.add_segments(scoring.score_raw_lines(_raw(spark, data_dir)))
    n, total = scored.agg(F.count(F.lit(1)), F.sum("Monetary")).first()
    dist = reports.segment_distribution(scored).collect()
    assert sum(r.CustomerCount for r in dist) == n and abs(sum(r.Percentage for r in dist) - 100) < 0.1
    tiers = reports.revenue_tier_summary(scored).collect()
    assert sum(r.customers for r in tiers) == n and sum(r.revenue for r in tiers) == total
    cells = reports.score_cells(scored).collect()
    assert sum(r.customers for r in cells) == n
    assert all(r.Segment != "Cannot Lose Them" and r.RecommendedAction != "VIP Win-Back Offer" for r in cells)


def test_month_end_counts_do_not_depend_on_bucket_size(spark, data_dir):
    from custvalue.operators import history

    clean = cleaning.clean_lines(_raw(spark, data_dir))
    invoices = invoices_of(clean)
    a = {tuple(r) for r in history.monthly_segment_counts(invoices).collect()}
    b = {tuple(r) for r in history.monthly_segment_counts(invoices, rows_per_bucket=300).collect()}
    assert a == b
