"""Labels and segment reports on score rows whose results were worked out by hand."""

from __future__ import annotations

from decimal import Decimal

from custvalue.operators import reports
from custvalue.operators.segments import add_segments

# (customer, recency score, frequency score, monetary score, revenue) -> segment, priority, action, tier
WORKED = [
    ((1, 5, 4, 1, "5000.00"), ("Champions", 1, "Reward & Upsell", "High Value")),
    ((2, 5, 3, 5, "4999.99"), ("Loyal Customers", 2, "Loyalty Program", "Mid Value")),
    ((3, 3, 3, 3, "1000.00"), ("Potential Loyalists", 3, "Email Re-activation", "Mid Value")),
    ((4, 5, 2, 5, "999.99"), ("Recent Customers", 4, "Standard Newsletter", "Low Value")),
    ((5, 4, 1, 1, "10.00"), ("Promising", 5, "Standard Newsletter", "Low Value")),
    ((6, 3, 5, 2, "10.00"), ("Need Attention", 6, "Standard Newsletter", "Low Value")),
    ((7, 1, 3, 3, "10.00"), ("About to Sleep", 7, "Immediate Re-engagement Campaign", "Low Value")),
    ((8, 2, 5, 5, "7000.00"), ("At Risk", 8, "Immediate Re-engagement Campaign", "High Value")),
    ((9, 1, 4, 1, "30.00"), ("At Risk", 8, "Immediate Re-engagement Campaign", "Low Value")),
    ((10, 2, 1, 2, "10.00"), ("Hibernating", 10, "Standard Newsletter", "Low Value")),
    ((11, 1, 2, 1, "10.00"), ("Lost", 11, "Standard Newsletter", "Low Value")),
    ((12, 3, 1, 1, None), ("Others", 12, "Standard Newsletter", "Low Value")),
    ((13, None, 5, 5, "10.00"), ("Others", 12, "Standard Newsletter", "Low Value")),
]


def _view(spark):
    rows = [
        (c, 10 * c, c, money and Decimal(money), r, f, m, (r or 0) + f + m, f"{r or 0}{f}{m}")
        for (c, r, f, m, money), _ in WORKED
    ]
    schema = (
        "CustomerID long, Recency int, Frequency int, Monetary decimal(12,2), R_Score tinyint, F_Score tinyint, "
        "M_Score tinyint, RFM_Score tinyint, RFM_Segment string"
    )
    return add_segments(spark.createDataFrame(rows, schema))


def test_labels(spark):
    rows = {r.CustomerID: r for r in _view(spark).collect()}
    for (customer, *_), labels in WORKED:
        r = rows[customer]
        assert (r.Segment, r.SegmentPriority, r.RecommendedAction, r.RevenueTier) == labels


def test_at_risk_customers_by_revenue(spark):
    assert [r.CustomerID for r in reports.top_at_risk(_view(spark), k=10).collect()] == [8, 9]
