"""Stored scores held against a fresh scoring: what replacing them would change for each customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custvalue.operators.segments import add_segments


def _summary(stored: DataFrame, columns: list[str]) -> DataFrame:
    """One row per stored customer: the row count, and the range of each column (null if a row lacks a value)."""
    rows = F.count(F.lit(1))
    ranges = [
        F.when(F.count(c) == rows, F.struct(F.min(c).alias("low"), F.max(c).alias("high"))).alias(c)
        for c in [*columns, "Segment"]
    ]
    return add_segments(stored).groupBy("CustomerID").agg(rows.alias("stored_rows"), *ranges)


def stored_scores_check(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Compare the ``stored`` score table with ``fresh`` scores, customer by customer.

    ``status`` is ``not stored``, ``not scored``, ``equal`` or ``different``; ``differences`` names the columns in which
    at least one stored row differs. Numbers compare by value and a null differs from everything. Repeated stored rows
    are reduced before the join, so a customer stored many times costs no more than another.
    """
    columns = [c for c in fresh.columns if c != "CustomerID"]
    old = _summary(stored, columns).alias("old")
    new = add_segments(fresh).withColumn("scored", F.lit(True)).alias("new")

    def differs(c: str) -> Column:
        value = F.col(f"new.{c}")
        equal = (F.col(f"old.{c}.low") == value) & (F.col(f"old.{c}.high") == value)
        return ~F.coalesce(equal, F.lit(False))

    differences = F.concat_ws(",", *[F.when(differs(c), F.lit(c)) for c in columns])
    status = (
        F.when(F.col("stored_rows").isNull(), "not stored")
        .when(F.col("scored").isNull(), "not scored")
        .when(differences == "", "equal")
        .otherwise("different")
    )
    kept = F.col("old.Segment")
    return old.join(new, F.col("old.CustomerID") == F.col("new.CustomerID"), "full").select(
        F.coalesce("old.CustomerID", "new.CustomerID").alias("CustomerID"),
        F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
        status.alias("status"),
        F.when(status == "different", differences).alias("differences"),
        F.when(kept["low"] == kept["high"], kept["low"]).alias("stored_segment"),
        F.col("new.Segment").alias("new_segment"),
    )
