"""Metrics in hash partitions: a merge leaves the files of other customers alone."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from custvalue.operators import merge
from custvalue.plans import jobs
from custvalue.sources import parts

LINES = (
    "InvoiceNo string, StockCode string, Description string, Quantity bigint, InvoiceDate timestamp_ntz, "
    "UnitPrice decimal(18,4), CustomerID bigint, Country string, TotalPrice decimal(38,4)"
)
FEED = f"{LINES}, file_name string, line_no bigint"


def _line(customer, invoice, day):
    return (invoice, "A", "made-up product", 2, dt.datetime(2023, 1, day), Decimal(3), customer, "France", Decimal(6))


def _files(spark, database):
    rows = spark.table(f"{database}.customer_metrics").selectExpr("part", "_metadata.file_path AS path").distinct()
    return {row.part: row.path for row in rows.collect()}


def _rows(df):
    return sorted(tuple(row) for row in df.collect())


def test_a_merge_writes_only_the_partitions_of_its_customers(spark):
    export = [_line(customer, f"{customer}-{n}", n) for customer in range(100) for n in (1, 2)]
    feed = [(*_line(7, "7-2", 3), "f", 1), (*_line(7, "7-3", 4), "f", 2), (*_line(7, "7-3", 4), "f", 2)]
    clean, new = spark.createDataFrame(export, LINES), spark.createDataFrame(feed, FEED)
    invoices = jobs.store_customer_metrics(spark, clean, database="parts_test", customers_per_part=10)
    before = _files(spark, "parts_test")
    assert len(before) > 5
    merged = _rows(jobs.merge_feed_job(spark, invoices, new, database="parts_test"))
    after = _files(spark, "parts_test")
    assert sum(before[part] != after[part] for part in before) == 1 and before.keys() == after.keys()
    union = clean.unionByName(new.dropDuplicates(["file_name", "line_no"]).select(clean.columns))
    assert merged == _rows(merge.metrics_from_invoices(merge.invoice_totals(union)))
    assert _rows(jobs.merge_feed_job(spark, invoices, new, database="parts_test")) == merged


def test_new_customers_empty_feeds_and_a_smaller_export(spark):
    few = spark.createDataFrame([_line(1, "1", 1)], LINES)
    many = spark.createDataFrame([_line(customer, str(customer), 1) for customer in range(60)], LINES)
    jobs.store_customer_metrics(spark, many, database="parts_small", customers_per_part=10)
    invoices = jobs.store_customer_metrics(spark, few, database="parts_small", customers_per_part=10)
    assert parts.read_parts(spark, "parts_small", "customer_metrics").count() == 1
    empty = spark.createDataFrame([], FEED)
    assert jobs.merge_feed_job(spark, invoices, empty, database="parts_small").count() == 1
    new = spark.createDataFrame([(*_line(c, "9", 2), "f", c) for c in range(1, 31)], FEED)
    assert jobs.merge_feed_job(spark, invoices, new, database="parts_small").count() == 30
