"""Distinct customers over any span of months, from small stored summaries instead of the lines.

Counts of distinct customers do not add up, but their sketches do: one HyperLogLog sketch for each month, breakdown and
label is stored, and those of a span are merged. A sketch of ``PRECISION`` 15 is off by 0.6 % as a rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRECISION = 15


def monthly_sketches(clean: DataFrame, labels: DataFrame) -> DataFrame:
    """(month, breakdown, label, customers): sketches in total, per country and per segment.

    ``clean`` has CustomerID, InvoiceDate and Country, ``labels`` the Segment of each CustomerID.
    """
    # One row for each customer, month and country before the labels are joined.
    active = clean.select(
        "CustomerID", F.date_format("InvoiceDate", "yyyy-MM").alias("month"), "Country"
    ).distinct().join(labels.select("CustomerID", "Segment"), "CustomerID", "left")
    breakdowns = F.array(
        *(
            F.struct(F.lit(name).alias("breakdown"), label.alias("label"))
            for name, label in (("all", F.lit("all")), ("country", F.col("Country")), ("segment", F.col("Segment")))
        )
    )
    return (
        active.select("CustomerID", "month", F.inline(breakdowns))
        .where("label is not null")
        .groupBy("month", "breakdown", "label")
        .agg(F.hll_sketch_agg("CustomerID", PRECISION).alias("customers"))
    )


def customers_by_period(sketches: DataFrame) -> DataFrame:
    """The estimated distinct customers of every span between two months with sales."""
    # One value for each calendar month with sales.
    months = [row.month for row in sketches.where("breakdown = 'all'").select("month").distinct().collect()]
    every = F.array(*map(F.lit, months)).cast("array<string>")
    starts = F.filter(every, lambda month: month <= F.col("month"))
    ends = F.filter(every, lambda month: month >= F.col("month"))
    return (
        sketches.select("*", F.explode(starts).alias("from_month"))
        .select("*", F.explode(ends).alias("to_month"))
        .groupBy("from_month", "to_month", "breakdown", "label")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("customers_estimate"))
    )
