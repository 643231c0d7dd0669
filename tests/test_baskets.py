"""Products bought together: what counts once, and which lines are left out before invoices are put together."""

from __future__ import annotations

from decimal import Decimal

from custvalue.operators import baskets


def test_lines_of_invoices_are_chosen_without_a_shuffle(spark):
    raw = spark.createDataFrame(
        [("i1", "p", 1, 2.0, 7.0)] * 2,
        "InvoiceNo string, StockCode string, Quantity int, UnitPrice double, CustomerID double",
    )
    lines = baskets.invoice_products(raw)
    assert "Exchange" not in lines._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in lines.collect()} == {(7, "i1", "p")}


def test_repeated_lines_do_not_make_products_frequent(spark):
    # "rare" has three lines, as many as the bound asks of invoices, but is on one invoice only.
    rows = [("1", "a"), ("1", "b"), ("1", "b"), ("2", "a"), ("2", "b"), ("3", "a"), ("3", "b"), ("4", "a"), (None, "b")]
    lines = spark.createDataFrame([*rows, *[("1", "rare")] * 3], "InvoiceNo string, StockCode string")
    pairs = baskets.product_pairs(lines, Decimal("0.75")).collect()
    assert {(r["product"], r["companion"], r["invoices"], r["support"], r["confidence"], r["lift"]) for r in pairs} == {
        ("a", "b", 3, 0.75, 0.75, 1.0),
        ("b", "a", 3, 0.75, 1.0, 1.0),
    }
