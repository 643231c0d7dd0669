"""End-to-end jobs: scoring, warehouse setup, profiling, dashboard refresh.

Each job reads its inputs with explicit schemas, computes with the operators,
and replaces (never appends to) its outputs, so a rerun after a stop or a
failure gives the same result.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custvalue.config import stable
from custvalue.functions.parsing import INVOICE_DATE_FORMAT, parse_invoice_date
from custvalue.operators import cleaning, constraints, history, merge, profiling, reports, scoring, segments, slicers
from custvalue.operators.invoices import totals_of_invoices
from custvalue.sources import parts, sinks, versions
from custvalue.sources.tables import read_as_stored, read_export_text, read_lines, typed_export

log = logging.getLogger("custvalue")

DATABASE = "rfm_analytics"
METRICS_TABLE = "customer_metrics"
CUSTOMERS_PER_PART = 1_000_000
VERSIONED_SCORES = "rfm_score_versions"
SNAPSHOT_NAME = "%Y%m%dT%H%M%S"


def scoring_job(
    spark: SparkSession,
    lines_path: str,
    out_dir: str,
    *,
    database: str = DATABASE,
    database_location: str | None = None,
    lines_format: str = "parquet",
    date_format: str = INVOICE_DATE_FORMAT,
    jdbc_url: str | None = None,
    jdbc_table: str = sinks.SCORE_TABLE,
    jdbc_properties: dict[str, str] | None = None,
    write_rejected: bool = False,
) -> DataFrame:
    """Clean raw lines, score every customer and publish the score table.

    One scan of the lines (``lines_format`` csv or parquet) gives the metrics of every customer, and on
    the way the counts of the cleaning funnel; both are logged. A kept line with an unparsable date fails
    here, before anything is written. The scores are stored once; then the audit CSV, the warehouse
    table and, when a JDBC URL is given, the relational table are replaced. ``write_rejected`` writes the
    rejected lines to a quarantine table as well, which takes a second scan. Returns the stored scores.
    """
    raw = read_lines(spark, lines_path, lines_format)
    observed, funnel = cleaning.observe_funnel(raw)
    metrics, customers = scoring.metrics_with_recency(scoring.customer_totals_from_raw(observed, date_format))
    if customers:
        log.info("%d customers", customers)
        for line in cleaning.funnel_report(funnel.get) + profiling.metrics_report(metrics):
            log.info(line)
    scores = stable(scoring.score_metrics(metrics, customers))
    if write_rejected:
        sinks.write_table(cleaning.rejected_lines(raw), os.path.join(out_dir, "rejected_lines"))
    sinks.write_audit_csv(scores, os.path.join(out_dir, "audit_csv"))
    sinks.create_namespace(spark, database, database_location)
    sinks.store_scores_table(scores, database)
    if jdbc_url:
        sinks.write_jdbc(sinks.typed_scores(scores), jdbc_url, jdbc_table, jdbc_properties)
    return scores


def warehouse_setup_job(
    spark: SparkSession, scores: DataFrame, *, database: str = DATABASE, database_location: str | None = None
) -> DataFrame:
    """Create the namespace, store the typed and commented score table, write the
    constraint report and publish the segment view.

    Returns the table as stored now; a later job that replaces it does not change these rows."""
    sinks.create_namespace(spark, database, database_location)
    stored = sinks.store_scores_table(scores, database)
    report = constraints.scores_constraints(stored)
    name = f"`{database}`.`{sinks.CONSTRAINT_REPORT}`"
    sinks.store_table(report, database, sinks.CONSTRAINT_REPORT)
    for row in spark.table(name).where(F.col("violations") > 0).collect():
        log.warning("constraint %s violated by %d", row.check, row.violations)
    sinks.publish_segment_view(spark, database)
    return stable(stored)


def score_versions_job(
    spark: SparkSession, invoices: DataFrame, cutoff: dt.datetime, *, database: str = DATABASE
) -> DataFrame:
    """Publish the scores as of ``cutoff`` and those of today as versions, named by their snapshots.

    ``invoices`` come from :func:`custvalue.operators.invoices.customer_invoices`. The catalog table shows the latest
    snapshot. Returns the rows of both versions as readers find them.
    """
    sinks.create_namespace(spark, database)
    root = versions.table_root(spark, database, VERSIONED_SCORES)
    published = []
    for part in (history.invoices_before(invoices, cutoff), invoices):
        metrics, customers = scoring.metrics_with_recency(totals_of_invoices(part))
        scores = scoring.score_metrics(metrics, customers)
        snapshot = metrics.agg(F.max("LastPurchaseDate")).first()[0] + dt.timedelta(days=1)
        name = snapshot.strftime(SNAPSHOT_NAME)
        versions.write_version(scores, root, name)
        published.append(name)
    newest = max(versions.complete_versions(spark, root).items())
    versions.point_table(spark, database, VERSIONED_SCORES, newest[1])
    columns = ", ".join(f"{name} {kind}" for name, kind in scores.dtypes)
    rows = versions.read_versions(spark, root, columns).where(F.col("version").isin(published))
    return rows.select(
        F.to_timestamp_ntz("version", F.lit("yyyyMMdd'T'HHmmss")).alias("snapshot"),
        *scores.columns,
        (F.col("version") == max(published)).alias("is_current"),
    )


def store_customer_metrics(
    spark: SparkSession, clean: DataFrame, *, database: str = DATABASE, customers_per_part: int = CUSTOMERS_PER_PART
) -> DataFrame:
    """Replace the stored per-customer metrics by those of ``clean``; return the invoice totals behind them."""
    invoices = stable(merge.invoice_totals(clean))
    sinks.create_namespace(spark, database)
    count = invoices.agg(F.approx_count_distinct("CustomerID")).first()[0]
    metrics = merge.metrics_from_invoices(invoices)
    parts.store_parts(metrics, database, METRICS_TABLE, "CustomerID", count // customers_per_part + 1)
    return invoices


def merge_feed_job(
    spark: SparkSession, invoices: DataFrame, feed_lines: DataFrame, *, database: str = DATABASE
) -> DataFrame:
    """Merge clean feed lines into the stored per-customer metrics; return the table's rows.

    Only partitions with customers in the feed are read and written again. ``invoices`` are the invoice totals that the
    stored metrics started from. Merging the same lines again changes nothing.
    """
    lines = stable(feed_lines)
    touched = parts.read_parts(spark, database, METRICS_TABLE, lines.select("CustomerID"))
    parts.update_parts(merge.merge_metrics(touched, invoices, lines), database, METRICS_TABLE, "CustomerID")
    return parts.read_parts(spark, database, METRICS_TABLE)


def rescore_job(
    spark: SparkSession, clean: DataFrame, feed_lines: DataFrame, *, database: str = DATABASE
) -> DataFrame:
    """Score every customer over the export and the feed, and replace the published score table."""
    scores = stable(merge.rescore_with_feed(clean, feed_lines))
    sinks.create_namespace(spark, database)
    sinks.store_scores_table(scores, database)
    return scores


def _write_all(outputs: dict[str, DataFrame], out_dir: str) -> DataFrame:
    spark = next(iter(outputs.values())).sparkSession
    rows = []
    for name, df in outputs.items():
        path = os.path.join(out_dir, name)
        sinks.write_table(df, path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "output string, path string, rows bigint")


def profiling_job(spark: SparkSession, lines_path: str, out_dir: str, *, lines_format: str = "parquet") -> DataFrame:
    """Profile raw lines: shape, types, missing values, statistics and three chart tables.

    Each table is written under ``out_dir``; returns one row per table with its row count.
    """
    raw = read_lines(spark, lines_path, lines_format)
    valid = cleaning.valid_sales(raw)
    orders = stable(profiling.orders_per_customer(valid))
    countries = stable(profiling.country_revenue(valid))
    outputs = {
        "table_profile": profiling.table_profile(read_as_stored(spark, lines_path, lines_format)),
        "null_counts": profiling.null_counts(raw),
        "describe_lines": profiling.describe_lines(raw),
        "monthly_revenue": profiling.monthly_revenue_from_raw(raw),
        "country_revenue": countries,
        "top_countries": profiling.first_countries(countries),
        "orders_per_customer": orders,
        "frequency_histogram": profiling.frequency_histogram(orders),
    }
    return _write_all(outputs, out_dir)


CHART_COLUMNS = {"InvoiceNo", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"}


def export_profiling_job(
    spark: SparkSession, export_path: str, out_dir: str, *, date_format: str = INVOICE_DATE_FORMAT
) -> DataFrame:
    """Profile a CSV export as delivered, with the columns of its own header.

    The export is parsed once. Writes the profile and the tables behind three charts (revenue per month, top
    countries, invoices per customer) under ``out_dir``; the charts need their columns under the usual names. Returns
    the profile.
    """
    text = stable(read_export_text(spark, export_path))
    outputs = {"profile": profiling.profile_export(text, date_format=date_format)}
    if missing := CHART_COLUMNS - set(text.columns):
        log.warning("no chart tables: the export has no %s", ", ".join(sorted(missing)))
    else:
        dates = parse_invoice_date("InvoiceDate", date_format)
        valid = stable(cleaning.valid_sales(typed_export(text).withColumn("InvoiceDate", dates)))
        outputs |= {
            "monthly_revenue": profiling.monthly_revenue(valid),
            "top_countries": profiling.first_countries(profiling.country_revenue(valid)),
            "frequency_histogram": profiling.frequency_histogram(stable(profiling.orders_per_customer(valid))),
        }
    _write_all(outputs, out_dir)
    return spark.read.parquet(os.path.join(out_dir, "profile"))


def dashboard_refresh_job(spark: SparkSession, scores: DataFrame, states: DataFrame, out_dir: str) -> DataFrame:
    """Import the segment view and recompute every card, chart and table under every selection.

    Returns one row per refreshed table with its row count.
    """
    # Money stays decimal until it has been added up; only the imported table has the dashboard's field types.
    view = stable(segments.add_segments(scores))
    chosen = slicers.sliced_rows(view, states)
    outputs = {
        "dashboard_import": reports.dashboard_import(view),
        "kpi_cards": slicers.kpi_cards(view, states),
        "slicer_measures": slicers.slicer_measures(view, states),
        "segment_counts": slicers.segment_counts(view, states),
        "segment_revenue_share": slicers.segment_revenue_share(view, states),
        "revenue_by_segment": slicers.revenue_by_segment(view, states),
        "value_quadrants": reports.value_quadrants(chosen, keep=["state_id"]),
        "at_risk_action_list": reports.at_risk_action_list(chosen, keep=["state_id"]),
        "sliced_segments": slicers.sliced_segments(view, states),
    }
    return _write_all(outputs, out_dir)
