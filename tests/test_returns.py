"""Returned goods matched to purchases, and stored scores compared with fresh ones."""

from __future__ import annotations

from decimal import Decimal

from custvalue.operators.returns import returned_purchases
from custvalue.operators.stored_scores import stored_scores_check
from custvalue.schemas import RAW_LINES, SCORES


def _line(invoice, code, quantity, day, customer=1.0, price=2.0):
    return (invoice, code, "made-up product", quantity, f"1/{day}/2023 9:05", price, customer, "France")


def _matches(spark, lines):
    rows = returned_purchases(spark.createDataFrame(lines, RAW_LINES)).collect()
    return sorted(
        ((r.CustomerID, r.StockCode, r.returned_at.day, r.purchased_at and r.purchased_at.day, r.units) for r in rows),
        key=str,
    )


def test_the_latest_open_purchase_is_taken_back_first(spark):
    lines = [
        _line("1", "A", 5, 1), _line("2", "A", 3, 2), _line("2", "A", 3, 2),
        _line("C3", "A", -7, 3), _line("4", "A", 1, 4), _line("C5", "A", -9, 5),
        _line("6", "A", 4, 6),  # bought after every return
        _line("7", "B", 9, 1), _line("8", "a", -1, 2),  # product codes count exactly as given
    ]
    assert _matches(spark, lines) == sorted([
        (1, "A", 3, 2, 6), (1, "A", 3, 1, 1), (1, "A", 5, 4, 1), (1, "A", 5, 1, 4), (1, "A", 5, None, 4),
        (1, "a", 2, None, 1),
    ], key=str)


def test_lines_that_do_not_count(spark):
    lines = [
        _line("1", "A", 5, 1, customer=None), _line("C2", "A", -5, 2, customer=None),
        _line("C3", "A", -5, 2, price=0.0), _line("C4", "A", -5, 2, price=float("nan")),
        _line("C5", "B", 5, 1), _line("6", "B", -2, 1),  # a cancelled purchase is no purchase
        _line(None, None, 2, 1), _line(None, None, -1, 1),  # same time: the purchase comes first
    ]
    assert _matches(spark, lines) == sorted([(1, "B", 1, None, 2), (1, None, 1, 1, 1)], key=str)
    assert _matches(spark, []) == []


def test_stored_scores_are_compared_by_customer(spark):
    money = Decimal("10.50")
    same, changed = (1, 3, 2, money, 5, 2, 1, 8, "521"), (2, 3, 2, money, 5, 2, 1, 8, "521")
    stored = [same, same, changed, changed[:1] + (4, 2, None) + changed[4:], (3,) + same[1:]]
    fresh = [same, changed, (4,) + same[1:]]
    rows = stored_scores_check(spark.createDataFrame(stored, SCORES), spark.createDataFrame(fresh, SCORES)).collect()
    assert sorted((r.CustomerID, r.stored_rows, r.status, r.differences) for r in rows) == [
        (1, 2, "equal", None), (2, 2, "different", "Recency,Monetary"), (3, 1, "not scored", None),
        (4, 0, "not stored", None),
    ]
    assert {r.CustomerID for r in rows if r.stored_segment is None} == {4}
    assert {r.CustomerID for r in rows if r.new_segment is None} == {3}
