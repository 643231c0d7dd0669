"""The score table's declared key and not-null constraints, checked as a report.

Parquet tables cannot enforce a primary key and silently accept nulls in
columns declared NOT NULL, so the constraints are checked instead of enforced:
violations are counted and reported, never repaired or dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custvalue.schemas import SCORE_COLUMNS


def scores_constraints(scores: DataFrame, key: str = "CustomerID", columns=SCORE_COLUMNS) -> DataFrame:
    """Ten rows: ``primary_key`` (keys on more than one row) and ``not_null:<column>`` (null rows)."""
    repeated = (
        scores.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .agg(F.count_if(F.col("_rows") > 1).alias("violations"))
        .select(F.lit("primary_key").alias("check"), F.col("violations").cast("bigint"))
    )
    nulls = scores.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = F.array(
        *[F.struct(F.lit(f"not_null:{c}").alias("check"), F.col(c).cast("bigint").alias("violations")) for c in columns]
    )
    return repeated.unionByName(nulls.select(F.inline(rows)))
