"""Approximate queries stay within their stated error against exact answers."""

from __future__ import annotations

import os

import duckdb
import pytest

from compare import duckdb_rows
from custvalue.operators.reference_sql import read_sql, reference_sql
from custvalue.plans import queries


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _positions(folder):
    """Exact normalised positions p = (r-1)/(n-1) per customer and metric, and the exact scores."""
    sql = reference_sql()
    scores = sql["scoring_job"]
    metrics = sql["customer_metrics"]
    query = f"""
        WITH m AS ({metrics}), s AS ({scores}),
        r AS (
            SELECT CustomerID, count(*) OVER () AS n,
                   rank() OVER (ORDER BY Recency) AS rr,
                   row_number() OVER (ORDER BY Frequency, CustomerID) AS fr,
                   row_number() OVER (ORDER BY Monetary, CustomerID) AS mr
            FROM m
        )
        SELECT r.CustomerID, (rr - 1) / (n - 1), (fr - 1) / (n - 1), (mr - 1) / (n - 1), s.R_Score, s.F_Score, s.M_Score
        FROM r JOIN s USING (CustomerID)
    """
    _, rows = duckdb_rows(folder, query)
    return {r[0]: r[1:] for r in rows}


def _near_edge(p: float) -> bool:
    return any(abs(p - edge) <= 0.01 for edge in (0.2, 0.4, 0.6, 0.8))


def test_monthly_active_estimates(spark, folder):
    cols, exact = duckdb_rows(
        folder,
        f"SELECT strftime(InvoiceDate, '%Y-%m'), count(DISTINCT CustomerID) FROM ({read_sql('clean_lines')}) GROUP BY 1",
    )
    got = {r.YearMonth: r.customers_estimate for r in queries.approx_monthly_active_customers(spark, folder).collect()}
    assert set(got) == {m for m, _ in exact}
    for month, n in exact:
        assert abs(got[month] - n) <= (2 if n < 40 else 0.05 * n)


def test_customers_of_any_span_are_within_three_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    clean = queries.clean_lines(spark, folder).toPandas()
    labels = queries.customer_segments(spark, folder).toPandas().set_index("CustomerID")["Segment"]
    clean["month"] = clean["InvoiceDate"].dt.strftime("%Y-%m")
    clean["segment"] = clean["CustomerID"].map(labels)
    found = queries.customers_by_period(spark, folder).toPandas()
    months = sorted(clean["month"].unique())
    assert len(found[found["breakdown"] == "all"]) == len(months) * (len(months) + 1) // 2
    for row in found.sample(200, random_state=1).itertuples():
        lines = clean[(clean["month"] >= row.from_month) & (clean["month"] <= row.to_month)]
        column = {"all": None, "country": "Country", "segment": "segment"}[row.breakdown]
        exact = (lines if column is None else lines[lines[column] == row.label])["CustomerID"].nunique()
        assert exact > 0 and abs(row.customers_estimate - exact) <= max(2, 0.03 * exact)
