"""Jobs that publish tables, run again by a new process over the same storage, and after a crash."""

from __future__ import annotations

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

RUN = """
import datetime as dt
import os
import sys

from pyspark.sql import SparkSession

from custvalue.config import stable
from custvalue.operators import cleaning, invoices
from custvalue.plans import jobs
from custvalue.sources.tables import read_invoice_lines, read_scored_customers

store, data = sys.argv[1:]
spark = (
    SparkSession.builder.master("local[4]")
    .config("spark.ui.enabled", "false")
    .config("spark.sql.shuffle.partitions", "1")
    .config("spark.checkpoint.dir", f"{store}/checkpoints")
    .config("spark.sql.warehouse.dir", f"{store}/warehouse")
    .getOrCreate()
)
lines = f"{data}/invoice_lines.parquet"
raw = read_invoice_lines(spark, lines)
scores = jobs.scoring_job(spark, lines, f"{store}/out")
assert spark.table("rfm_analytics.rfm_scores").count() == scores.count() > 0
clean = cleaning.clean_lines(raw)
feed = clean.limit(3).selectExpr("*", "'f' AS file_name", "monotonically_increasing_id() AS line_no")
base = jobs.store_customer_metrics(spark, clean)
merged = jobs.merge_feed_job(spark, base, stable(feed))
assert spark.table("rfm_analytics.customer_metrics").count() == merged.count() == scores.count()
assert jobs.rescore_job(spark, clean, stable(feed)).count() == scores.count()
jobs.warehouse_setup_job(spark, read_scored_customers(spark, f"{data}/scored_customers.parquet"))
assert spark.table("rfm_analytics.vw_customer_segments").count() > 0
both = jobs.score_versions_job(spark, stable(invoices.customer_invoices(raw)), dt.datetime(2023, 7, 1))
current = both.where("is_current").drop("snapshot", "is_current")
assert both.select("snapshot").distinct().count() == 2 and both.count() == both.select("snapshot", "CustomerID").distinct().count()
published = spark.table("rfm_analytics.rfm_score_versions")
assert published.exceptAll(current).isEmpty() and current.exceptAll(published).isEmpty()
print("rows", both.count())
"""


def _run(store: str, data: str) -> str:
    done = subprocess.run(
        [sys.executable, "-c", RUN, store, data], cwd=ROOT, capture_output=True, text=True, timeout=600, check=False
    )
    assert done.returncode == 0, done.stderr[-3000:]
    return done.stdout.splitlines()[-1]


def test_a_second_process_gets_the_same_tables(scratch, data_dir):
    data = os.path.join(data_dir, "sf0.001")
    first = _run(scratch, data)
    # What a run that crashed while writing leaves behind.
    half = os.path.join(scratch, "warehouse", "rfm_analytics.db", "rfm_score_versions_versions", "version=99990101T000000", "written=1")
    os.makedirs(half)
    with open(os.path.join(half, "part-0.parquet"), "w") as file:
        file.write("half written")
    assert _run(scratch, data) == first
