"""Cleaning of raw invoice lines.

Two rule sets exist on purpose. Scoring keeps attributed, positive,
non-cancelled sales (four rules, applied in order). Profiling keeps every line
with a positive quantity and price, anonymous lines and cancellation invoices
included, so its revenue does not reconcile with the scores.

Filters are written on the raw columns so that they reach the Parquet scan as
pushed filters; parsing and typing happen in the projection above them, so
the dates of dropped lines are never examined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from custvalue.functions.parsing import (
    INVOICE_DATE_FORMAT,
    customer_id_long,
    is_cancelled,
    line_total,
    nan_to_null,
    parse_invoice_date,
    price_decimal,
    year_month,
)
from custvalue.schemas import RAW_COLUMNS


def _positive(c: Column) -> Column:
    return F.coalesce(c > 0, F.lit(False))


def rule_failures() -> list[tuple[int, str, Column]]:
    """The scoring rules in order: (step, name, condition that fails the line)."""
    return [
        (1, "no_customer", customer_id_long("CustomerID").isNull()),
        (2, "non_positive_quantity", ~_positive(F.col("Quantity"))),
        (3, "non_positive_price", ~_positive(nan_to_null("UnitPrice"))),
        (4, "cancelled", is_cancelled("InvoiceNo")),
    ]


def passes_scoring_rules() -> Column:
    """True for a line that the scoring job keeps (use in a filter: null means dropped).

    Written as plain comparisons so that Parquet can use them (IsNotNull,
    GreaterThan are pushed to the scan); the NaN checks run right after.
    """
    cid, qty, price, inv = F.col("CustomerID"), F.col("Quantity"), F.col("UnitPrice"), F.col("InvoiceNo")
    return (
        cid.isNotNull()
        & ~F.isnan(cid)
        & (qty > 0)
        & (price > 0)
        & ~F.isnan(price)
        & (inv.isNull() | ~inv.startswith("C"))
    )


def passes_profiling_rules() -> Column:
    """True for a valid sale in the profiling sense: positive quantity and price (use in a filter)."""
    price = F.col("UnitPrice")
    return (F.col("Quantity") > 0) & (price > 0) & ~F.isnan(price)


def _typed(date_format: str = INVOICE_DATE_FORMAT) -> list[Column]:
    return [
        F.col("InvoiceNo"),
        F.col("StockCode"),
        F.col("Description"),
        F.col("Quantity"),
        parse_invoice_date("InvoiceDate", date_format).alias("InvoiceDate"),
        price_decimal("UnitPrice").alias("UnitPrice"),
        customer_id_long("CustomerID").alias("CustomerID"),
        F.col("Country"),
    ]


def clean_lines(raw: DataFrame, date_format: str = INVOICE_DATE_FORMAT) -> DataFrame:
    """Lines the scoring job keeps, typed, with ``TotalPrice``; repeats are kept.

    A kept line whose date does not parse fails the job.
    """
    typed = raw.where(passes_scoring_rules()).select(*_typed(date_format))
    return typed.withColumn("TotalPrice", line_total("Quantity", "UnitPrice"))


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Every raw line the scoring job drops, charged to the first rule it fails.

    Columns are the raw ones, unparsed, plus ``rule`` and ``rule_step``.
    """
    rule = F.lit(None).cast("string")
    step = F.lit(None).cast("int")
    for number, name, fails in reversed(rule_failures()):
        rule = F.when(fails, F.lit(name)).otherwise(rule)
        step = F.when(fails, F.lit(number)).otherwise(step)
    tagged = raw.select(*RAW_COLUMNS, rule.alias("rule"), step.alias("rule_step"))
    return tagged.where(F.col("rule_step").isNotNull())


def _rows_left() -> list[Column]:
    """Counts n0 (all rows) to n4 (rows left after the fourth rule)."""
    counts = [F.count(F.lit(1)).alias("n0")]
    keep = F.lit(True)
    for number, _, fails in rule_failures():
        keep = keep & ~fails
        counts.append(F.count_if(keep).alias(f"n{number}"))
    return counts


def observe_funnel(raw: DataFrame) -> tuple[DataFrame, Observation]:
    """``raw`` with the funnel's counts taken as the first job on it reads the lines."""
    observation = Observation("cleaning_funnel")
    return raw.observe(observation, *_rows_left()), observation


def funnel_report(counts: dict[str, int]) -> list[str]:
    """One line of text for each rule from observed counts."""
    lines = [f"{counts['n0']} raw lines"]
    for number, name, _ in rule_failures():
        left = counts[f"n{number}"]
        lines.append(f"step {number} {name}: rows left {left}, removed {counts[f'n{number - 1}'] - left}")
    return lines


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Rows left after each scoring rule in order, from one aggregate over the raw lines.

    Five rows: step 0 ``raw`` then one per rule, with rows removed by that rule
    and the percentage of all raw rows that this represents.
    """
    agg = raw.agg(*_rows_left())
    names = ["raw"] + [name for _, name, _ in rule_failures()]
    total = F.col("n0")
    rows = []
    for i, name in enumerate(names):
        left = F.col(f"n{i}")
        removed = F.lit(0).cast("bigint") if i == 0 else F.col(f"n{i - 1}") - left
        pct = F.when(total == 0, F.lit(0.0)).otherwise(100.0 * removed / total)
        rows.append(
            F.struct(
                F.lit(i).alias("step"),
                F.lit(name).alias("rule"),
                left.cast("bigint").alias("rows_left"),
                removed.cast("bigint").alias("rows_removed"),
                pct.cast("double").alias("pct_removed"),
            )
        )
    return agg.select(F.inline(F.array(*rows)))


def typed_lines(raw: DataFrame) -> DataFrame:
    """Every raw line parsed and typed, with line total and calendar month (profiling view)."""
    typed = raw.select(*_typed())
    return typed.withColumns(
        {
            "TotalPrice": line_total("Quantity", "UnitPrice"),
            "YearMonth": year_month("InvoiceDate"),
        }
    )


def valid_sales(raw: DataFrame) -> DataFrame:
    """Profiling's sales: positive quantity and price; anonymous and cancelled invoices stay."""
    return typed_lines(raw.where(passes_profiling_rules()))
