"""Exact global ranks, prefix sums and quantiles without a single-task window.

An unpartitioned window (``Window.orderBy(...)`` with no partition) moves every
row into one task. Global order statistics are therefore computed in range
buckets, in the same way at every size:

1. Spark's range partitioner (``repartitionByRange``) samples the sort keys and
   places each row; the partition index is its bucket. There is one bucket for
   every ``ROWS_PER_BUCKET`` rows.
2. Within a bucket: for row numbers, the partition is sorted and the lower
   33 bits of ``monotonically_increasing_id`` give the row number; for
   weighted prefix sums, a window partitioned by bucket sums the weights.
3. Bucket totals (one row per bucket) become offsets that are joined back.

Bucket boundaries only decide the balance of the work, never the result:
ranks are exact. Putting the customer id in the key lets the partitioner
split heavy ties (for example the many customers with a single invoice).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custvalue.config import stable

ROWS_PER_BUCKET = 1_000_000


def _range_buckets(df: DataFrame, order_cols: Sequence[str], n_rows: int | None, rows_per_bucket: int) -> DataFrame:
    """``df`` dealt into ranges of ``order_cols``, so many that none holds much more than ``rows_per_bucket`` rows."""
    n_rows = df.count() if n_rows is None else n_rows
    return df.repartitionByRange(max(1, math.ceil(n_rows / rows_per_bucket)), *[F.col(c).asc() for c in order_cols])


def _add_offsets(tagged: DataFrame, total: Column, within: Column, out_col: str) -> DataFrame:
    """``out_col`` = ``within`` plus the totals of all earlier buckets."""
    totals = tagged.groupBy("_bucket").agg(total.alias("_total"))
    # One row per bucket: ordering them in one task is cheap.
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).cast("bigint").alias("_offset")
    )
    return tagged.join(offsets, "_bucket").withColumn(out_col, (F.col("_offset") + within).cast("bigint"))


def exclusive_prefix_sum(
    df: DataFrame,
    order_cols: Sequence[str],
    out_col: str,
    weight: Column,
    *,
    n_rows: int | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``out_col`` = sum of ``weight`` over the rows before this one in ``order_cols`` order.

    ``order_cols`` must be non-null and unique per row, so the order is total.
    """
    parted = _range_buckets(df, order_cols, n_rows, rows_per_bucket)
    # Stored, because another run of the partitioner may draw other boundaries.
    tagged = stable(parted.withColumns({"_bucket": F.spark_partition_id(), "_weight": weight.cast("bigint")}))
    before = Window.partitionBy("_bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    tagged = tagged.withColumn("_within", F.coalesce(F.sum("_weight").over(before), F.lit(0).cast("bigint")))
    return _add_offsets(tagged, F.sum("_weight"), F.col("_within"), out_col).drop(
        "_bucket", "_weight", "_within", "_offset"
    )


def row_position(
    df: DataFrame,
    order_cols: Sequence[str],
    out_col: str,
    *,
    n_rows: int | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """1-based position of each row in ``order_cols`` order (``row_number`` over the whole table)."""
    parted = _range_buckets(df, order_cols, n_rows, rows_per_bucket).sortWithinPartitions(*order_cols)
    tagged = stable(
        parted.withColumns({"_bucket": F.spark_partition_id(), "_row_id": F.monotonically_increasing_id()})
    )
    within = F.col("_row_id") - F.shiftleft(F.col("_bucket").cast("bigint"), 33) + 1
    return _add_offsets(tagged, F.count(F.lit(1)), within, out_col).drop("_bucket", "_row_id", "_offset")


def positions_within(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    out_col: str,
    weight: Column | None = None,
    **kwargs,
) -> DataFrame:
    """Rows (or the sum of ``weight``) before each row within its ``group_col`` value, in ``order_cols`` order.

    One global position over (group, order...) minus that of the group's first row.
    """
    keys = [group_col, *order_cols]
    if weight is None:
        ranked = stable(row_position(df, keys, "_global", **kwargs))
    else:
        ranked = stable(exclusive_prefix_sum(df, keys, "_global", weight, **kwargs))
    # Stored, so that the planner knows its size: if it is small, a large group's rows stay where they are.
    starts = stable(ranked.groupBy(group_col).agg(F.min("_global").alias("_start")))
    return (
        ranked.join(starts, group_col)
        .withColumn(out_col, F.col("_global") - F.col("_start"))
        .drop("_global", "_start")
    )


def quantile_bin_column(position: Column, n: Column, bins: int = 5) -> Column:
    """:func:`quantile_bin` with a per-row ``n`` (a lone row gets bin 1)."""
    numerator = F.lit(bins) * (position.cast("bigint") - 1) + n - 2
    binned = F.greatest(F.lit(1).cast("bigint"), F.floor(numerator / (n - 1)).cast("bigint"))
    return F.when(n < 2, F.lit(1)).otherwise(binned).cast("int")


def value_counts_with_offsets(df: DataFrame, value_col: str, *, n_rows: int | None = None, **kwargs) -> DataFrame:
    """Distinct non-null values with ``_n`` (rows) and ``_before`` (rows with a smaller value).

    Materialised, because callers read it several times (edges, ranks).
    ``n_rows`` may give an upper bound on the number of distinct values (the
    row count is one), which saves counting them before choosing buckets.
    """
    counts = df.where(F.col(value_col).isNotNull()).groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))
    if n_rows is None:
        counts = stable(counts)
    return stable(exclusive_prefix_sum(counts, [value_col], "_before", F.col("_n"), n_rows=n_rows, **kwargs))


def values_at_positions(offsets: DataFrame, value_col: str, positions: Sequence[int]) -> dict[int, Any]:
    """The values at the given 0-based positions of the ascending order (a handful of rows)."""
    wanted = F.array(*[F.lit(int(p)) for p in sorted(set(positions))])
    hits = offsets.select(
        F.col(value_col).alias("_v"),
        F.explode(
            F.filter(wanted, lambda p: (p >= F.col("_before")) & (p < F.col("_before") + F.col("_n")))
        ).alias("_pos"),
    ).collect()
    return {r["_pos"]: r["_v"] for r in hits}


def interpolated_quantiles(offsets: DataFrame, value_col: str, n: int, qs: Sequence[float]) -> list[float | None]:
    """Linearly interpolated quantiles from a value-offsets table of ``n`` rows."""
    if n == 0:
        return [None for _ in qs]
    spots = []
    for q in qs:
        h = (n - 1) * float(q)
        spots.append((math.floor(h), math.ceil(h), h - math.floor(h)))
    found = values_at_positions(offsets, value_col, [p for lo, hi, _ in spots for p in (lo, hi)])
    out = []
    for lo, hi, frac in spots:
        a, b = float(found[lo]), float(found[hi])
        out.append(a + (b - a) * frac)
    return out


def quantile_bin(position: Column | str, n: int, bins: int = 5) -> Column:
    """Equal-frequency bin of a 1-based position among ``n`` rows.

    ``bin = max(1, ceil(bins * (r - 1) / (n - 1)))``, computed in integers. This
    is what cutting the positions at linearly interpolated quantile edges
    gives, right-closed with the first bin holding the minimum; it differs
    from ``ntile``, which front-loads the remainder. A lone row gets bin 1.
    """
    r = F.col(position) if isinstance(position, str) else position
    if n < 2:
        return F.lit(1)
    numerator = F.lit(bins) * (r.cast("bigint") - 1) + F.lit(n - 2)
    return F.greatest(F.lit(1).cast("bigint"), F.floor(numerator / F.lit(n - 1)).cast("bigint")).cast(
        "int"
    )


def value_counts(df: DataFrame, value_col: str, group_col: str) -> DataFrame:
    """Materialised (group, value, _n) counts of the non-null values."""
    return stable(
        df.where(F.col(value_col).isNotNull())
        .groupBy(group_col, value_col)
        .agg(F.count(F.lit(1)).alias("_n"))
    )


def linear_quantiles(
    df: DataFrame,
    value_col: str,
    qs: Sequence[float],
    *,
    group_col: str | None = None,
    counts: DataFrame | None = None,
    **kwargs,
) -> DataFrame:
    """Exact linearly interpolated quantiles, distributed.

    For each group and each ``q``, the value at position ``h = (n - 1) q``
    (0-based, ascending, nulls ignored) interpolated between the values at
    ``floor(h)`` and ``ceil(h)``. Works on distinct-value counts, so heavy
    repeats cost nothing, and locates positions with the range-bucket prefix
    sum instead of collecting values into one task. Returns
    ``(group?, q, value double)``; groups with no values are absent.
    ``counts`` may pass a (group, value, _n) table from :func:`value_counts`.
    """
    grouped_input = group_col is not None
    if not grouped_input:
        group_col = "_group"
        df = df.withColumn(group_col, F.lit(0))
    keys = [group_col, value_col]
    if counts is None:
        counts = value_counts(df, value_col, group_col)
    prefix = exclusive_prefix_sum(counts, keys, "_before", F.col("_n"), **kwargs)
    # One row per group; the groups are a handful of metric names or a constant.
    per_group = prefix.groupBy(group_col).agg(
        F.min("_before").alias("_start"), F.sum("_n").alias("_count")
    )
    prefix = prefix.join(F.broadcast(per_group), group_col)
    prefix = prefix.withColumn("_before", F.col("_before") - F.col("_start"))
    wanted = []
    for q in qs:
        h = (F.col("_count") - 1).cast("double") * F.lit(float(q))
        for kind, pos in (("lo", F.floor(h)), ("hi", F.ceil(h))):
            wanted.append(
                F.struct(
                    F.lit(float(q)).alias("q"),
                    F.lit(kind).alias("kind"),
                    pos.cast("bigint").alias("pos"),
                    (h - F.floor(h)).alias("frac"),
                )
            )
    hits = prefix.select(
        group_col,
        F.col(value_col).cast("double").alias("_v"),
        F.explode(
            F.filter(
                F.array(*wanted),
                lambda w: (w["pos"] >= F.col("_before")) & (w["pos"] < F.col("_before") + F.col("_n")),
            )
        ).alias("_w"),
    )
    grouped = hits.groupBy(group_col, F.col("_w.q").alias("q")).agg(
        F.max(F.when(F.col("_w.kind") == "lo", F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_w.kind") == "hi", F.col("_v"))).alias("_hi"),
        F.max("_w.frac").alias("_frac"),
    )
    return grouped.select(
        *([group_col] if grouped_input else []),
        "q",
        (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_frac")).alias("value"),
    )
