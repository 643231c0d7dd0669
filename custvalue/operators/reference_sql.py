"""DuckDB SQL stating what each query returns, assembled from the ``.sql`` files here.

The SQL uses plain global windows and DuckDB's own quantiles, so it checks the
distributed Spark implementation independently. Tables are referred to by
name (``invoice_lines``, ``scored_customers``, ``slicer_states``); fragments
are nested by replacing ``{name}`` placeholders with other fragments.
"""

from __future__ import annotations

import os

from custvalue.sources.sinks import segment_view_sql

_HERE = os.path.dirname(os.path.abspath(__file__))

# Cutoff of the point-in-time queries, as a DuckDB timestamp literal.
AS_OF_CUTOFF_SQL = "TIMESTAMP '2023-07-01 00:00:00'"


def read_sql(name: str, **parts: str) -> str:
    """The SQL file ``name``, with ``{part}`` placeholders replaced."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    for key, value in parts.items():
        text = text.replace("{" + key + "}", value)
    return text


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL over the standard tables."""
    clean = read_sql("clean_lines")
    typed = read_sql("typed_lines")
    valid = read_sql("valid_sales", typed_lines=typed)
    metrics = read_sql("customer_metrics", clean_lines=clean)
    scores = read_sql("rfm_scores", clean_lines=clean)
    before = f"SELECT * FROM ({clean}) WHERE InvoiceDate < {AS_OF_CUTOFF_SQL}"
    scores_then = read_sql("rfm_scores", clean_lines=before)
    labelled = segment_view_sql(f"({scores})")
    labelled_then = segment_view_sql(f"({scores_then})")
    monthly = read_sql(
        "monthly_segments", clean_lines=clean, segment_labels_scored=segment_view_sql("scored", ["*"])
    )
    pairs = read_sql("product_pairs", clean_lines=clean)
    view = segment_view_sql("scored_customers")
    sliced = read_sql("sliced_rows", segments=view)
    country = read_sql("country_revenue", valid_sales=valid)
    orders = read_sql("orders_per_customer", valid_sales=valid)
    return {
        "clean_lines": clean,
        "rejected_lines": read_sql("rejected_lines"),
        "cleaning_funnel": read_sql("cleaning_funnel"),
        "typed_lines": typed,
        "valid_sales": valid,
        "snapshot_date": read_sql("snapshot_date", clean_lines=clean),
        "customer_metrics": metrics,
        "monetary_rank": read_sql("monetary_rank", customer_metrics=metrics),
        "recency_edges": read_sql("recency_edges", customer_metrics=metrics),
        "describe_metrics": read_sql("describe_metrics", customer_metrics=metrics),
        "null_counts": read_sql("null_counts"),
        "table_profile": read_sql("table_profile"),
        "describe_lines": read_sql("describe_lines"),
        "monthly_revenue": read_sql("monthly_revenue", valid_sales=valid),
        "country_revenue": country,
        "top_countries": read_sql("top_countries", country_revenue=country),
        "orders_per_customer": orders,
        "frequency_histogram": read_sql("frequency_histogram", orders_per_customer=orders),
        "scoring_job": scores,
        "scores_preview": read_sql("scores_preview", scores=scores),
        "customer_segments": labelled,
        "segment_summary_job": read_sql("segment_distribution", segments=labelled),
        "kpi_summary_from_lines": read_sql("kpi_summary", segments=scores),
        "top_at_risk_from_lines": read_sql("top_at_risk", segments=labelled),
        "revenue_tier_summary": read_sql("revenue_tier_summary", segments=labelled),
        "action_segment_crosstab": read_sql("action_segment_crosstab", segments=labelled),
        "score_cells": read_sql("score_cells", segments=labelled),
        "segment_monthly_revenue": read_sql("segment_monthly_revenue", clean_lines=clean, segments=labelled),
        "scores_as_of": scores_then,
        "segment_transitions": read_sql(
            "segment_transitions",
            segments=labelled,
            segments_as_of=labelled_then,
        ),
        "segments_view": view,
        "scores_constraints": read_sql("scores_constraints"),
        "segment_distribution": read_sql("segment_distribution", segments=view),
        "kpi_summary": read_sql("kpi_summary", segments=view),
        "top_at_risk": read_sql("top_at_risk", segments=view),
        "at_risk_action_list": read_sql("at_risk_action_list", segments=view),
        "revenue_by_segment": read_sql("revenue_by_segment", segments=view),
        "value_quadrants": read_sql("value_quadrants", segments=view),
        "kpi_cards": read_sql("kpi_cards", segments=view),
        "dashboard_import": read_sql("dashboard_import", segments=view),
        "sliced_segments": read_sql("sliced_segments", segments=view),
        "slicer_measures": read_sql("slicer_measures", segments=view),
        "segment_counts": read_sql("segment_counts", sliced_rows=sliced),
        "segment_revenue_share": read_sql("segment_revenue_share", segments=view, sliced_rows=sliced),
        "cohort_retention": read_sql("cohort_retention", clean_lines=clean),
        "monthly_segment_counts": read_sql("monthly_segment_counts", monthly_segments=monthly),
        "segment_history": read_sql("segment_history", monthly_segments=monthly),
        "segment_lifetime_value": read_sql(
            "segment_lifetime_value", clean_lines=clean, segments_as_of=labelled_then, cutoff=AS_OF_CUTOFF_SQL
        ),
        "product_pairs": pairs,
        "upsell_offers": read_sql("upsell_offers", clean_lines=clean, segments=labelled, product_pairs=pairs),
        "net_revenue_tiers": read_sql("net_revenue_tiers", customer_metrics=metrics),
        "returned_purchases": read_sql("returned_purchases", clean_lines=clean),
        "stored_scores_check": read_sql("stored_scores_check", segments=view, fresh=labelled),
        "database_publish_job": labelled,
        "overdue_customers": read_sql("overdue_customers", clean_lines=clean),
        "slice_by_labels": read_sql("slice_by_labels", segments=view),
        "revenue_deciles": read_sql("revenue_deciles", customer_metrics=metrics),
        "score_boundaries": read_sql("score_boundaries", scores=scores),
        "audit_csv_round_trip": "SELECT * FROM scored_customers",
        "jdbc_replace": "SELECT * FROM scored_customers",
        "warehouse_setup_job": "SELECT * FROM scored_customers",
    }
