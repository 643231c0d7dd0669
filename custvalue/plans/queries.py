"""Named queries over a folder holding the standard Parquet tables.

Every function takes ``(spark, folder)`` where ``folder`` contains
``invoice_lines.parquet``, ``scored_customers.parquet``,
``slicer_states.parquet`` and ``invoice_feed.parquet``, and returns a lazy
DataFrame (jobs that must write first do so, then return what they wrote).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from custvalue.config import stable, work_dir
from custvalue.operators import (
    approx,
    baskets,
    cleaning,
    constraints,
    history,
    invoices,
    periods,
    reports,
    returns,
    rhythm,
    scoring,
    segments,
    slicers,
    stored_scores,
)
from custvalue.plans import jobs
from custvalue.sources.tables import (
    read_as_stored,
    read_invoice_lines,
    read_scored_customers,
    read_slicer_states,
    table_path,
)

# Cutoff of the point-in-time queries.
AS_OF_CUTOFF = dt.datetime(2023, 7, 1)
UPSELL_ACTION = "Reward & Upsell"


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_invoice_lines(spark, table_path(folder, "invoice_lines"))


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_lines(_raw(spark, folder))


def _invoices(spark: SparkSession, folder: str) -> DataFrame:
    return stable(invoices.customer_invoices(_raw(spark, folder)))


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    return read_scored_customers(spark, table_path(folder, "scored_customers"))


def _states(spark: SparkSession, folder: str) -> DataFrame:
    return read_slicer_states(spark, table_path(folder, "slicer_states"))


def _view(spark: SparkSession, folder: str) -> DataFrame:
    return segments.add_segments(_scored(spark, folder))


# --- cleaning and profiling -------------------------------------------------


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines the scoring job keeps: attributed, positive, non-cancelled sales, typed, with TotalPrice."""
    return _clean(spark, folder)


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows left after each scoring rule in order, with rows and percent removed."""
    return cleaning.cleaning_funnel(_raw(spark, folder))


def typed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line parsed and typed, with line total and calendar month (profiling view)."""
    return cleaning.typed_lines(_raw(spark, folder))


def valid_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Profiling's sales: positive quantity and price; anonymous lines and cancellations stay."""
    return cleaning.valid_sales(_raw(spark, folder))


def profiling_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole exploratory profile, each table written; returns an index of the outputs."""
    return jobs.profiling_job(spark, table_path(folder, "invoice_lines"), work_dir(spark, "profiling"))


# --- metrics and scoring ----------------------------------------------------


def snapshot_date(spark: SparkSession, folder: str) -> DataFrame:
    """The point in time recency is measured against: one day after the latest clean line."""
    return scoring.snapshot_date(_clean(spark, folder))


def _metrics(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.metrics_from_raw(_raw(spark, folder))


def customer_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: last purchase, recency in days, distinct invoices and exact revenue."""
    return _metrics(spark, folder)


def recency_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The six recency quantile edges bounding the recency bins, flagging coinciding ones."""
    return scoring.recency_edges(_metrics(spark, folder))


def monetary_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Exact global position of every customer by revenue, ties by customer id."""
    return scoring.monetary_rank(_metrics(spark, folder))


def revenue_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Customers in tenths by revenue (top first) with each tenth's share of revenue."""
    return reports.revenue_deciles(_metrics(spark, folder))


def scores(spark: SparkSession, folder: str) -> DataFrame:
    """The score table computed from the raw lines (no outputs written)."""
    return scoring.score_raw_lines(_raw(spark, folder))


def scoring_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main job: clean, score every customer and publish the score table (CSV and catalog)."""
    return jobs.scoring_job(spark, table_path(folder, "invoice_lines"), work_dir(spark, "scoring"))


def scores_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The ten lowest customer ids of the score table, as the job prints after loading."""
    return scoring.scores_preview(scores(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Scores from raw lines with segment, priority, recommended action and revenue tier."""
    return segments.add_segments(scores(spark, folder))


def segment_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers each segment has and what they are worth, from raw lines."""
    return reports.segment_distribution(customer_segments(spark, folder))


def kpi_summary_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Headline customer and revenue figures computed from raw lines."""
    return reports.kpi_summary(scores(spark, folder))


def top_at_risk_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-revenue at-risk customers computed from raw lines."""
    return reports.top_at_risk(customer_segments(spark, folder))


def revenue_tier_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and rounded revenue per revenue tier, from raw lines."""
    return reports.revenue_tier_summary(customer_segments(spark, folder))


def action_segment_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per (segment, recommended action) pair: where the action does not follow the segment."""
    return reports.action_segment_crosstab(customer_segments(spark, folder))


def score_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Per metric and score, the customers and the range of real values they cover."""
    return reports.score_boundaries(scores(spark, folder))


def score_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per (R, F, M) cell with the labels the rules give that cell."""
    return reports.score_cells(customer_segments(spark, folder))


def segment_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly clean revenue split by each customer's current segment."""
    raw = _raw(spark, folder)
    labels = segments.add_segments(scoring.score_raw_lines(raw)).select("CustomerID", "Segment")
    return reports.segment_monthly_revenue(raw, labels)


def scores_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The score table as it would have been computed from the lines before the cutoff."""
    return history.scores_as_of(_clean(spark, folder), AS_OF_CUTOFF)


def segment_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per (segment at the cutoff, segment now); New when not scored then."""
    return history.segment_transitions(_invoices(spark, folder), AS_OF_CUTOFF)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly first-purchase cohorts and how many of them buy in each later month."""
    return history.cohort_retention(_raw(spark, folder))


def monthly_segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Segment sizes at every month end, scoring all history before each cutoff."""
    return history.monthly_segment_counts(_invoices(spark, folder))


def segment_history(spark: SparkSession, folder: str) -> DataFrame:
    """From which month to which every customer held each segment."""
    return history.segment_history(_invoices(spark, folder))


def segment_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """What customers spent in the months after the cutoff, by the segment they had then."""
    return history.segment_lifetime_value(_invoices(spark, folder), AS_OF_CUTOFF)


def score_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the scores as of the cutoff and those of today as versions, and read both back."""
    return jobs.score_versions_job(spark, _invoices(spark, folder), AS_OF_CUTOFF)


def overdue_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who have been away longer than ever before, and the revenue at stake."""
    return rhythm.overdue_customers(_invoices(spark, folder))


def net_revenue_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's revenue before and after returns, with the tier of each."""
    raw = _raw(spark, folder)
    return returns.net_revenue_tiers(scoring.customer_totals_from_raw(raw), raw)


def returned_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Returned units with the purchases that they take back."""
    return returns.returned_purchases(_raw(spark, folder))


# --- products ---------------------------------------------------------------


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Products that are often on the same invoice."""
    return baskets.product_pairs(stable(baskets.invoice_products(_raw(spark, folder))))


def upsell_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Five offers for every customer whose recommended action is an upsell."""
    view = customer_segments(spark, folder)
    bought = stable(baskets.invoice_products(_raw(spark, folder)))
    chosen = view.where(view["RecommendedAction"] == UPSELL_ACTION)
    return baskets.upsell_offers(bought, chosen, baskets.product_pairs(bought))


# --- learned models --------------------------------------------------------


# --- approximate figures ----------------------------------------------------


def approx_customer_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers with clean lines (HyperLogLog)."""
    return approx.approx_customer_count(_clean(spark, folder))


def approx_country_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per country (HyperLogLog)."""
    return approx.approx_country_customers(_clean(spark, folder))


def approx_monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct purchasing customers per month (HyperLogLog)."""
    return approx.approx_monthly_active_customers(_clean(spark, folder))


def customers_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct customers of every span of months, from stored monthly sketches."""
    sketches = stable(periods.monthly_sketches(_clean(spark, folder), customer_segments(spark, folder)))
    return periods.customers_by_period(sketches)


def approx_metric_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of recency, frequency and revenue (quantile summaries)."""
    return approx.approx_metric_quartiles(_metrics(spark, folder))


def approx_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores from quantile summaries, off by at most one near bin edges; no sort of customers."""
    return approx.approx_scores(_metrics(spark, folder), materialize=False)


# --- the warehouse score table and the dashboard ----------------------------


def scores_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Key and not-null violations of the stored score table, reported instead of enforced."""
    return constraints.scores_constraints(_scored(spark, folder))


def segment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per segment with percentage and means, in priority order, from the stored scores."""
    return reports.segment_distribution(_view(spark, folder))


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers, formatted total revenue, mean orders and mean revenue from the stored scores."""
    return reports.kpi_summary(_view(spark, folder))


def top_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-revenue At Risk or Cannot Lose Them rows with formatted revenue."""
    return reports.top_at_risk(_view(spark, folder))


def at_risk_action_list(spark: SparkSession, folder: str) -> DataFrame:
    """Every at-risk row with scores and recommended action, highest revenue first."""
    return reports.at_risk_action_list(_view(spark, folder))


def revenue_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per segment, highest first (the bar chart)."""
    return reports.revenue_by_segment(_view(spark, folder))


def value_quadrants(spark: SparkSession, folder: str) -> DataFrame:
    """Scatter points of recency against revenue in four quadrants at 90 days and 1,000 pounds."""
    return reports.value_quadrants(_view(spark, folder))


def kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    """The four formatted dashboard cards."""
    return reports.kpi_cards(_view(spark, folder))


def dashboard_import(spark: SparkSession, folder: str) -> DataFrame:
    """The segment view with the dashboard model's field types."""
    return reports.dashboard_import(_view(spark, folder))


def sliced_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The view rows each saved slicer selection keeps."""
    return slicers.sliced_segments(_view(spark, folder), _states(spark, folder))


def slice_by_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The view rows of two segments and two revenue tiers, picked by their labels."""
    return slicers.slice_by_labels(
        _view(spark, folder), ["At Risk", "Hibernating"], ["High Value", "Mid Value"]
    )


def slicer_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Total and at-risk revenue, customers, mean revenue and at-risk share per selection."""
    return slicers.slicer_measures(_view(spark, folder), _states(spark, folder))


def segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and share per segment for every selection (the donut)."""
    return slicers.segment_counts(_view(spark, folder), _states(spark, folder))


def segment_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Segment revenue over the unfiltered total for every selection."""
    return slicers.segment_revenue_share(_view(spark, folder), _states(spark, folder))


def dashboard_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute every dashboard table under every selection; returns an index of the outputs."""
    return jobs.dashboard_refresh_job(
        spark, _scored(spark, folder), _states(spark, folder), work_dir(spark, "dashboard")
    )


def warehouse_setup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Create the namespace, store the typed commented table, report constraints, publish the view."""
    return jobs.warehouse_setup_job(spark, _scored(spark, folder))


# Embedded Derby runs inside the job's own JVM: no server, no port.
DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def stored_scores_check(spark: SparkSession, folder: str) -> DataFrame:
    """What replacing the stored scores by a fresh scoring of the lines would change for each customer."""
    return stored_scores.stored_scores_check(_scored(spark, folder), scores(spark, folder))
