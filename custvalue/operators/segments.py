"""Rule-based labels on top of the scores: segment, priority, action and revenue tier.

Each rule list is ordered and the first match wins. A condition on a null
score is false, so such rows fall through to later rules. The default rules
reproduce the published definitions exactly, including two shadowed rules:
``Cannot Lose Them`` is a subset of ``At Risk`` and ``VIP Win-Back Offer`` a
subset of the re-engagement campaign, so neither label is ever produced.
Rules are arguments, so a caller can reorder them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Condition = tuple[str, str, int]  # (score letter R/F/M, comparison, value)
Rule = tuple[str, Sequence[Condition]]

# Segment rules in priority order (priority = position, 1-based); first match wins.
SEGMENT_RULES: list[Rule] = [
    ("Champions", [("R", "=", 5), ("F", ">=", 4)]),
    ("Loyal Customers", [("R", ">=", 4), ("F", ">=", 3)]),
    ("Potential Loyalists", [("R", ">=", 3), ("F", ">=", 3), ("M", ">=", 3)]),
    ("Recent Customers", [("R", "=", 5), ("F", "<=", 2)]),
    ("Promising", [("R", ">=", 4), ("F", "<=", 2)]),
    ("Need Attention", [("R", "=", 3), ("F", ">=", 3)]),
    ("About to Sleep", [("R", "<=", 3), ("F", "<=", 3), ("M", ">=", 3)]),
    ("At Risk", [("R", "<=", 2), ("F", ">=", 3)]),
    ("Cannot Lose Them", [("R", "<=", 2), ("F", ">=", 4), ("M", ">=", 4)]),
    ("Hibernating", [("R", "=", 2), ("F", "<=", 2)]),
    ("Lost", [("R", "=", 1), ("F", "<=", 2)]),
]
DEFAULT_SEGMENT = "Others"

# Recommended actions in order; first match wins.
ACTION_RULES: list[Rule] = [
    ("Immediate Re-engagement Campaign", [("R", "<=", 2), ("F", ">=", 3)]),
    ("VIP Win-Back Offer", [("R", "<=", 2), ("F", ">=", 4), ("M", ">=", 4)]),
    ("Reward & Upsell", [("R", "=", 5), ("F", ">=", 4)]),
    ("Loyalty Program", [("R", ">=", 4), ("F", ">=", 3)]),
    ("Email Re-activation", [("R", "<=", 3), ("F", "<=", 3), ("M", ">=", 3)]),
]
DEFAULT_ACTION = "Standard Newsletter"

# Revenue tiers: lower bound (inclusive, pounds) and label, highest first.
REVENUE_TIERS: list[tuple[int, str]] = [(5000, "High Value"), (1000, "Mid Value")]
DEFAULT_TIER = "Low Value"

# The at-risk labels of the action lists, and the wider set used by the dashboard measures.
AT_RISK_SEGMENTS = ("At Risk", "Cannot Lose Them")
RISK_MEASURE_SEGMENTS = ("At Risk", "Cannot Lose Them", "Hibernating")

SCORE_COLUMNS = {"R": "R_Score", "F": "F_Score", "M": "M_Score"}


def _condition(cond: Condition, columns: dict[str, str]) -> Column:
    letter, op, value = cond
    c = F.col(columns[letter])
    if op == "=":
        return c == value
    if op == ">=":
        return c >= value
    if op == "<=":
        return c <= value
    raise ValueError(f"unknown comparison {op!r}")


def _matches(rule: Rule, columns: dict[str, str]) -> Column:
    result = F.lit(True)
    for cond in rule[1]:
        result = result & _condition(cond, columns)
    return result


def first_match_label(rules: Sequence[Rule], default: str, columns=SCORE_COLUMNS) -> Column:
    """Label of the first rule that matches, else ``default``."""
    expr = None
    for rule in rules:
        cond = _matches(rule, columns)
        expr = F.when(cond, F.lit(rule[0])) if expr is None else expr.when(cond, F.lit(rule[0]))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def first_match_position(rules: Sequence[Rule], columns=SCORE_COLUMNS) -> Column:
    """1-based position of the first rule that matches, ``len(rules) + 1`` if none."""
    expr = None
    for i, rule in enumerate(rules, start=1):
        cond = _matches(rule, columns)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    fallback = F.lit(len(rules) + 1)
    return fallback if expr is None else expr.otherwise(fallback)


def revenue_tier(monetary: Column | str = "Monetary", tiers=REVENUE_TIERS, default=DEFAULT_TIER) -> Column:
    """Revenue band of the (rounded) revenue; a null revenue is in the lowest band."""
    m = F.col(monetary) if isinstance(monetary, str) else monetary
    expr = None
    for bound, label in tiers:
        cond = m >= bound
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def add_segments(
    scores: DataFrame,
    *,
    segment_rules: Sequence[Rule] = SEGMENT_RULES,
    action_rules: Sequence[Rule] = ACTION_RULES,
) -> DataFrame:
    """The segment view: score rows plus Segment, SegmentPriority, RecommendedAction, RevenueTier."""
    return scores.withColumns(
        {
            "Segment": first_match_label(segment_rules, DEFAULT_SEGMENT),
            "SegmentPriority": first_match_position(segment_rules).cast("int"),
            "RecommendedAction": first_match_label(action_rules, DEFAULT_ACTION),
            "RevenueTier": revenue_tier("Monetary"),
        }
    )


def segment_filter(view: DataFrame, labels: Sequence[str] = AT_RISK_SEGMENTS) -> DataFrame:
    """Rows whose Segment is one of ``labels``."""
    return view.where(F.col("Segment").isin(list(labels)))


def segment_priorities(segment_rules: Sequence[Rule] = SEGMENT_RULES) -> list[tuple[str, int]]:
    """(label, priority) for every label, the default last."""
    out = [(rule[0], i) for i, rule in enumerate(segment_rules, start=1)]
    out.append((DEFAULT_SEGMENT, len(segment_rules) + 1))
    return out
