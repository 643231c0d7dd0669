"""Plan checks: no Python evaluation, no nested-loop or cartesian joins, filters reach the scan."""

from __future__ import annotations

import os

import pytest

from custvalue.plans import queries

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
TABLE_QUERIES = [
    "clean_lines", "customer_metrics", "scores", "customer_segments", "segment_summary_job", "monetary_rank",
     "segment_distribution", "slicer_measures", "segment_counts",
    "segment_revenue_share", "sliced_segments", "kpi_cards", "monthly_segment_counts",
    "segment_transitions", "approx_rfm_scores", "scores_constraints",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", TABLE_QUERIES)
def test_plan_has_no_python_or_nested_loops(spark, data_dir, name):
    plan = _plan(getattr(queries, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_cleaning_filters_and_columns_reach_the_scan(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    df = queries.clean_lines(spark, os.path.join(data_dir, "sf0.001")).select("CustomerID", "TotalPrice")
    plan = _plan(df)
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    for expected in ("IsNotNull(CustomerID)", "GreaterThan(Quantity,0)", "GreaterThan(UnitPrice,0.0)"):
        assert expected in pushed, pushed
    read = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "Description" not in read and "Country" not in read
