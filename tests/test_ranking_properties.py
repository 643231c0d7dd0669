"""Properties of the distributed ranking and the quantile bins."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from custvalue.operators import ranking


@settings(max_examples=200, deadline=None)
@given(st.integers(min_value=2, max_value=3000))
def test_bin_formula_equals_cutting_positions_at_quantile_edges(n):
    positions = np.arange(1, n + 1)
    expected = pd.qcut(positions, q=5, labels=[1, 2, 3, 4, 5]).astype(int)
    got = [max(1, -(-5 * (r - 1) // (n - 1))) for r in positions]
    assert list(expected) == got


def test_bin_column_matches_formula(spark):
    n = 4338
    df = spark.range(1, n + 1).select(ranking.quantile_bin(F.col("id"), n).alias("b"), F.col("id"))
    sizes = [r["count"] for r in df.groupBy("b").count().orderBy("b").collect()]
    assert sizes == [868, 867, 868, 867, 868]


def _table(spark, n, seed):
    rnd = random.Random(seed)
    rows = [(i, rnd.randint(1, 6)) for i in rnd.sample(range(1, 10 * n), n)]
    return spark.createDataFrame(rows, "CustomerID bigint, Frequency int").repartition(7), rows


def test_row_position_is_exact_with_many_buckets(spark):
    df, rows = _table(spark, 500, 3)
    ranked = ranking.row_position(df, ["Frequency", "CustomerID"], "pos", rows_per_bucket=37)
    got = {r.CustomerID: r.pos for r in ranked.collect()}
    expected = {cid: i for i, (_, cid) in enumerate(sorted((f, c) for c, f in rows), start=1)}
    assert got == expected


def test_row_position_does_not_depend_on_partitioning(spark):
    df, _ = _table(spark, 300, 5)
    a = {r.CustomerID: r.pos for r in ranking.row_position(df, ["Frequency", "CustomerID"], "pos").collect()}
    b = {
        r.CustomerID: r.pos
        for r in ranking.row_position(df.repartition(3), ["Frequency", "CustomerID"], "pos", rows_per_bucket=11).collect()
    }
    assert a == b


def test_shared_rank_for_ties(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 1), (4, 9), (5, 5)], "CustomerID bigint, Recency int")
    offsets = ranking.value_counts_with_offsets(df, "Recency", rows_per_bucket=1)
    got = {r.Recency: r._before + 1 for r in offsets.collect()}
    assert got == {1: 1, 5: 2, 9: 5}


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=40), min_size=1, max_size=60))
def test_linear_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    qs = [0.0, 0.2, 0.25, 0.5, 0.75, 1.0]
    got = {r.q: r.value for r in ranking.linear_quantiles(df, "v", qs, rows_per_bucket=5).collect()}
    for q in qs:
        assert abs(got[q] - float(np.quantile(values, q))) < 1e-9
