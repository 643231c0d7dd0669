"""The jobs from a CSV export, and dashboard measures of customers with several rows."""

from __future__ import annotations

import logging
import os

from pyspark.sql import functions as F

from custvalue.__main__ import main
from custvalue.operators import scoring, slicers

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"


def export(folder: str) -> str:
    """A made-up export: customer k buys k times, last on day k; the last three lines fail a rule."""
    lines = [
        f'{k}{n:02},A1,"a ""quoted"", text\nin two lines",{n + 1},2023-03-{k - n:02} 10:00,1.50,{k}.0,France\n'
        for k in range(1, 11)
        for n in range(k)
    ]
    lines += ["C900,A1,x,1,2023-03-20 10:00,1.0,3.0,France\n", "901,A1,x,-1,2023-03-20 10:00,1.0,3.0,France\n"]
    lines += ["902,A1,x,1,2023-03-20 10:00,1.0,,France\n"]
    path = os.path.join(folder, "export.csv")
    with open(path, "w", encoding="latin-1") as file:
        file.write(HEADER + "".join(lines))
    return path


def test_scores_from_a_csv_export(spark, scratch, caplog):
    out = os.path.join(scratch, "out")
    with caplog.at_level(logging.INFO, logger="custvalue"):
        main(["score", export(scratch), out, "--date-format", "yyyy-MM-dd HH:mm", "--database", "csv_scores"])
    rows = {r.CustomerID: r for r in spark.table("csv_scores.rfm_scores").collect()}
    assert {k: (r.Recency, r.Frequency, float(r.Monetary)) for k, r in rows.items()} == {
        k: (11 - k, k, 1.5 * k * (k + 1) / 2) for k in range(1, 11)
    }
    assert [rows[k].RFM_Segment for k in (1, 10)] == ["111", "555"]
    assert "58 raw lines" in caplog.messages
    assert "step 1 no_customer: rows left 57, removed 1" in caplog.messages
    assert "step 4 cancelled: rows left 55, removed 1" in caplog.messages
    assert any(line.startswith("Frequency: count 10, mean 5.5,") for line in caplog.messages)


def test_typed_dates_are_taken_as_they_are(spark):
    raw = spark.sql(
        "SELECT '1' AS InvoiceNo, 2L AS Quantity, TIMESTAMP_NTZ '2023-01-02 03:04:00' AS InvoiceDate,"
        " 1.5D AS UnitPrice, 7D AS CustomerID"
    )
    row = scoring.customer_totals_from_raw(raw).first()
    assert (row.CustomerID, row.LastPurchaseDate.isoformat(), float(row.Monetary)) == (7, "2023-01-02T03:04:00", 3.0)


def test_a_customer_in_two_cells_counts_once(spark):
    view = spark.createDataFrame(
        [(1, "Champions", "High Value", 10), (1, "At Risk", "High Value", 5), (2, "At Risk", "High Value", None), (None, "At Risk", "High Value", 1)],
        "CustomerID long, Segment string, RevenueTier string, Monetary int",
    ).withColumn("Monetary", F.col("Monetary").cast("decimal(12,2)"))
    states = spark.createDataFrame(
        [(1, None, ["High Value"]), (2, ["Champions", "Champions"], ["High Value"]), (3, ["none such"], ["High Value"])],
        "state_id long, segments array<string>, tiers array<string>",
    )
    rows = {r.state_id: r for r in slicers.slicer_measures(view, states).collect()}
    assert {k: (float(r.total_revenue), r.total_customers, r.avg_customer_revenue, float(r.at_risk_revenue), r.pct_at_risk) for k, r in rows.items()} == {
        1: (16.0, 2, 16 / 3, 6.0, 0.75),
        2: (10.0, 1, 10.0, 6.0, 3.0),
        3: (0.0, 0, None, 6.0, 0.0),
    }


def test_profile_takes_the_columns_of_the_export(spark, scratch):
    from custvalue.plans.jobs import export_profiling_job

    path = os.path.join(scratch, "export.csv")
    # Made-up lines: one column renamed, one added, one without any value.
    with open(path, "w", encoding="latin-1") as file:
        file.write("InvoiceNo,Units,InvoiceDate,Size €,Empty\n".replace("€", "£"))
        file.write('1,5,1/2/1970 0:00,1.5,\n2,NA,1/2/1970 0:00,"a ""b"",\nc",NULL\nC3,-1e1,1/4/1970 0:00,,\n2,1,,2,\n')
    rows = {r.column: r for r in export_profiling_job(spark, path, os.path.join(scratch, "out")).collect()}
    facts = {name: (r.position, r.kind, r.n_rows, r.n_missing) for name, r in rows.items()}
    assert facts == {
        "InvoiceNo": (1, "text", 4, 0), "Units": (2, "number", 4, 1), "InvoiceDate": (3, "timestamp", 4, 1),
        "Size £": (4, "text", 4, 1), "Empty": (5, "number", 4, 4),
    }
    units, day, empty = rows["Units"], rows["InvoiceDate"], rows["Empty"]
    assert (units.min, units.p25, units.p50, units.p75, units.max) == (-10, -4.5, 1, 3, 5)
    assert abs(units.std - 7.7674535) < 1e-6 and abs(units.mean + 4 / 3) < 1e-9
    assert (day.min, day.p50, day.max, day.std) == (86400, 86400, 3 * 86400, None)
    assert empty.mean is None and rows["InvoiceNo"].min is None


def test_export_profile_writes_the_chart_tables(spark, scratch):
    out = os.path.join(scratch, "out")
    main(["profile", export(scratch), out, "--date-format", "yyyy-MM-dd HH:mm"])
    assert spark.read.parquet(f"{out}/monthly_revenue").first().YearMonth == "2023-03"
    assert spark.read.parquet(f"{out}/top_countries").count() == 1
    assert spark.read.parquet(f"{out}/frequency_histogram").count() == 50


def test_dashboard_tables_follow_the_slicers(spark, scratch):
    from custvalue.plans.jobs import dashboard_refresh_job

    # Made-up customers: a champion, one at risk and one hibernating.
    scores = spark.createDataFrame(
        [(1, 5, 9, 6000.1, 5, 5, 5, 15, "555"), (2, 200, 4, 1500.2, 1, 4, 2, 7, "142"), (3, 150, 1, 20.0, 2, 1, 1, 4, "211")],
        "CustomerID long, Recency int, Frequency int, Monetary double, R_Score int, F_Score int, M_Score int, RFM_Score int, RFM_Segment string",
    ).withColumn("Monetary", F.col("Monetary").cast("decimal(12,2)"))
    states = spark.createDataFrame(
        [(1, None, None), (2, ["At Risk"], []), (3, ["Champions"], ["Low Value"])],
        "state_id long, segments array<string>, tiers array<string>",
    )
    index = {r.output: r.rows for r in dashboard_refresh_job(spark, scores, states, scratch).collect()}

    def table(name: str, *columns: str) -> set[tuple]:
        return {tuple(map(str, r)) for r in spark.read.parquet(os.path.join(scratch, name)).select(*columns).collect()}

    assert index["dashboard_import"] == 3 and index["kpi_cards"] == 3
    assert table("kpi_cards", "state_id", "total_revenue", "total_customers", "avg_customer_revenue", "at_risk_revenue") == {
        ("1", "£7,520", "3", "£2,506.77", "£1,520.20"),
        ("2", "£1,500", "1", "£1,500.20", "£1,520.20"),
        ("3", "£0", "0", "None", "£20.00"),
    }
    assert table("revenue_by_segment", "state_id", "Segment", "Revenue") == {
        ("1", "Champions", "6000.10"), ("1", "At Risk", "1500.20"), ("1", "Hibernating", "20.00"), ("2", "At Risk", "1500.20"),
    }
    assert table("value_quadrants", "state_id", "CustomerID", "Quadrant") == {
        ("1", "1", "Champions"), ("1", "2", "Cannot Lose Them"), ("1", "3", "At Risk"), ("2", "2", "Cannot Lose Them"),
    }
    assert table("at_risk_action_list", "state_id", "CustomerID") == {("1", "2"), ("2", "2")}
