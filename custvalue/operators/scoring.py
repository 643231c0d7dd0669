"""Customer metrics and RFM scores.

Per customer: latest purchase, distinct invoices (Frequency) and exact revenue
(Monetary); Recency is whole 24-hour periods from the latest purchase to the
snapshot (one day after the latest clean line, time of day kept), so it is at
least 1 and ``datediff``'s calendar-day count would be wrong.

Scores are equal-frequency bins over exact global positions:

* ``F_Score``: position in (Frequency, CustomerID) ascending.
* ``M_Score``: position in (unrounded Monetary, CustomerID) ascending.
* ``R_Score``: ``6 - bin`` of the smallest position among equal Recency values,
  so equal recencies always share a score.

The metrics table is read several times (size, snapshot, edge check, three
rankings), so it is checkpointed once; every pass sees the same rows and a
lost executor does not replay the aggregation over the raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custvalue.config import stable
from custvalue.functions.money import round_half_even
from custvalue.functions.parsing import INVOICE_DATE_FORMAT, whole_days_between
from custvalue.operators.ranking import (
    interpolated_quantiles,
    quantile_bin,
    row_position,
    value_counts_with_offsets,
)
from custvalue.schemas import MONEY

SCORE_BINS = 5
RECENCY_EDGE_QS = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)

SCORE_TABLE_COLUMNS = [
    "CustomerID",
    "Recency",
    "Frequency",
    "Monetary",
    "R_Score",
    "F_Score",
    "M_Score",
    "RFM_Score",
    "RFM_Segment",
]


class ScoringError(ValueError):
    """The scores are not defined for this input (too few customers or coinciding edges)."""


def customer_totals(clean: DataFrame) -> DataFrame:
    """Per customer: LastPurchaseDate, Frequency (distinct non-null invoices), Monetary (exact).

    Spark plans the distinct count with a first shuffle on (customer, invoice),
    so one very large customer is spread over many tasks, and the sum and max
    are combined map-side before the shuffle.
    """
    return clean.groupBy("CustomerID").agg(
        F.max("InvoiceDate").alias("LastPurchaseDate"),
        F.count_distinct("InvoiceNo").cast("int").alias("Frequency"),
        F.sum("TotalPrice").alias("Monetary"),
    )


def customer_totals_from_raw(raw: DataFrame, date_format: str = INVOICE_DATE_FORMAT) -> DataFrame:
    """Per-customer totals straight from raw lines, parsing each invoice's date once.

    All lines of an invoice carry the same date text, so the kept lines are
    first combined per (customer, invoice, date text) - map-side, before any
    shuffle - and only those far fewer rows have their dates parsed. Every
    kept line's date is still checked: an unparsable one fails the job. The
    second level is per (customer, invoice), so a customer holding a large
    share of the lines is spread over many tasks; the last level sees at most
    one row per invoice. Dates that are typed already are taken as they are.
    """
    from custvalue.functions.parsing import customer_id_long, line_total, parse_invoice_date, price_decimal
    from custvalue.operators.cleaning import passes_scoring_rules

    kept = raw.where(passes_scoring_rules()).select(
        customer_id_long("CustomerID").alias("CustomerID"),
        "InvoiceNo",
        F.col("InvoiceDate").alias("_date_text"),
        line_total("Quantity", price_decimal("UnitPrice")).alias("TotalPrice"),
    )
    per_text = kept.groupBy("CustomerID", "InvoiceNo", "_date_text").agg(F.sum("TotalPrice").alias("_m"))
    per_invoice = (
        per_text.withColumn("_ts", parse_invoice_date("_date_text", date_format))
        .groupBy("CustomerID", "InvoiceNo")
        .agg(F.max("_ts").alias("_last"), F.sum("_m").alias("_m"))
    )
    return per_invoice.groupBy("CustomerID").agg(
        F.max("_last").alias("LastPurchaseDate"),
        F.count("InvoiceNo").cast("int").alias("Frequency"),
        F.sum("_m").alias("Monetary"),
    )


def snapshot_date(clean: DataFrame) -> DataFrame:
    """One row: the latest clean invoice time and that time plus exactly one day."""
    last = F.max("InvoiceDate")
    return clean.agg(
        last.alias("last_clean_invoice"),
        (last + F.expr("INTERVAL 1 DAY")).alias("snapshot_date"),
    )


def recency_days(last_purchase: Column | str, snapshot: Column) -> Column:
    """Whole 24-hour periods from the last purchase to the snapshot (floor), zone-less."""
    return whole_days_between(last_purchase, snapshot)


def _ntz_literal(value) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def customer_metrics(clean: DataFrame) -> DataFrame:
    """Per customer: LastPurchaseDate, Recency, Frequency and unrounded Monetary.

    The snapshot is a one-row aggregate used as a scalar subquery, so the plan
    needs no join to attach it.
    """
    totals = customer_totals(clean)
    # The latest clean line is the latest of the customers' last purchases.
    snapshot = totals.agg(F.max("LastPurchaseDate") + F.expr("INTERVAL 1 DAY")).scalar()
    return totals.select(
        "CustomerID",
        "LastPurchaseDate",
        recency_days("LastPurchaseDate", snapshot).alias("Recency"),
        "Frequency",
        "Monetary",
    )


def metrics_with_recency(totals: DataFrame) -> tuple[DataFrame, int]:
    """Materialise per-customer totals and add Recency against their own snapshot.

    Returns the metrics and the number of customers (one small aggregate reads
    the snapshot and the count together).
    """
    totals = stable(totals)
    last, n = totals.agg(F.max("LastPurchaseDate"), F.count(F.lit(1))).first()
    snapshot = (
        F.lit(None).cast("timestamp_ntz") if last is None else _ntz_literal(last) + F.expr("INTERVAL 1 DAY")
    )
    metrics = totals.select(
        "CustomerID",
        "LastPurchaseDate",
        recency_days("LastPurchaseDate", snapshot).alias("Recency"),
        "Frequency",
        "Monetary",
    )
    return metrics, n


def metrics_from_raw(raw: DataFrame) -> DataFrame:
    """Per-customer metrics (LastPurchaseDate, Recency, Frequency, Monetary) from raw lines."""
    return metrics_with_recency(customer_totals_from_raw(raw))[0]


def recency_edges(metrics: DataFrame, recency_col: str = "Recency") -> DataFrame:
    """The six linearly interpolated Recency quantiles bounding the five recency bins.

    ``duplicate`` flags an edge equal to another one, which makes the bins
    undefined. Only the handful of order statistics involved reach the driver.
    """
    spark = metrics.sparkSession
    n = metrics.where(F.col(recency_col).isNotNull()).count()
    offsets = value_counts_with_offsets(metrics, recency_col)
    edges = interpolated_quantiles(offsets, recency_col, n, RECENCY_EDGE_QS)
    rows = [(q, e, e is not None and edges.count(e) > 1) for q, e in zip(RECENCY_EDGE_QS, edges)]
    return spark.createDataFrame(rows, "q double, edge double, duplicate boolean")


def check_recency_edges(metrics: DataFrame, recency_col: str = "Recency") -> None:
    """Raise :class:`ScoringError` when two of the six recency edges coincide."""
    n = metrics.where(F.col(recency_col).isNotNull()).count()
    _check_edges(value_counts_with_offsets(metrics, recency_col), recency_col, n)


def _check_edges(offsets: DataFrame, recency_col: str, n: int) -> None:
    edges = interpolated_quantiles(offsets, recency_col, n, RECENCY_EDGE_QS)
    if len(set(edges)) != len(edges):
        raise ScoringError(f"recency quantile edges coincide: {list(zip(RECENCY_EDGE_QS, edges))}")


def add_scores(
    metrics: DataFrame,
    *,
    strict: bool = True,
    bins: int = SCORE_BINS,
    checkpoint: bool = True,
    n: int | None = None,
    **rank_kwargs,
) -> DataFrame:
    """Score customers from ``(CustomerID, Recency, Frequency, Monetary)`` rows.

    ``strict`` reproduces the failure rules: fewer than two customers, or two
    coinciding recency edges, raise :class:`ScoringError`. Without it the bin
    formula is applied anyway and a lone customer gets bin 1 on every metric.
    Returns the input columns plus R_Score, F_Score, M_Score (int).

    Frequency and revenue positions come from two range-bucketed rankings;
    recency needs only its distinct values (whole days), whose offsets give
    both the six edges for the check and the shared rank of tied customers.
    """
    base = stable(metrics) if checkpoint else metrics
    if n is None:
        n = base.count()
    if strict and n < 2:
        raise ScoringError(f"scoring needs at least two customers, found {n}")
    # At most one distinct recency per customer: n bounds the distinct values.
    recency = value_counts_with_offsets(base, "Recency", n_rows=max(n, 1), **rank_kwargs)
    if strict:
        _check_edges(recency, "Recency", n)
    ranked = row_position(base, ["Frequency", "CustomerID"], "_f_pos", n_rows=n, **rank_kwargs)
    ranked = row_position(ranked, ["Monetary", "CustomerID"], "_m_pos", n_rows=n, **rank_kwargs)
    # One row per distinct recency (days); adaptive execution broadcasts it from its real size.
    ranked = ranked.join(
        recency.select("Recency", (F.col("_before") + 1).alias("_r_pos")), "Recency"
    )
    scored = ranked.withColumns(
        {
            "R_Score": (F.lit(bins + 1) - quantile_bin("_r_pos", n, bins)).cast("int"),
            "F_Score": quantile_bin("_f_pos", n, bins),
            "M_Score": quantile_bin("_m_pos", n, bins),
        }
    )
    return scored.drop("_f_pos", "_m_pos", "_r_pos")


def score_table(scored: DataFrame) -> DataFrame:
    """The nine published columns: rounded Monetary, combined score and the score digits."""
    r, f, m = F.col("R_Score"), F.col("F_Score"), F.col("M_Score")
    return scored.select(
        F.col("CustomerID").cast("bigint"),
        F.col("Recency").cast("int"),
        F.col("Frequency").cast("int"),
        round_half_even("Monetary", 2).cast(MONEY).alias("Monetary"),
        r.cast("int").alias("R_Score"),
        f.cast("int").alias("F_Score"),
        m.cast("int").alias("M_Score"),
        (r + f + m).cast("int").alias("RFM_Score"),
        F.concat(r.cast("string"), f.cast("string"), m.cast("string")).alias("RFM_Segment"),
    )


def score_customers(clean: DataFrame, *, strict: bool = True, **rank_kwargs) -> DataFrame:
    """Clean lines -> the score table (one row per customer)."""
    return score_totals(customer_totals(clean), strict=strict, **rank_kwargs)


def score_raw_lines(raw: DataFrame, *, strict: bool = True, **rank_kwargs) -> DataFrame:
    """Raw lines -> the score table, parsing each invoice's date once."""
    return score_totals(customer_totals_from_raw(raw), strict=strict, **rank_kwargs)


def score_totals(totals: DataFrame, *, strict: bool = True, **rank_kwargs) -> DataFrame:
    """Per-customer totals -> the score table.

    The totals are materialised first; the snapshot is then the latest of the
    customers' last purchases, read from that table, so the lines are
    scanned exactly once.
    """
    return score_metrics(*metrics_with_recency(totals), strict=strict, **rank_kwargs)


def score_metrics(metrics: DataFrame, n: int, *, strict: bool = True, **rank_kwargs) -> DataFrame:
    """Materialised metrics of ``n`` customers -> the score table."""
    if n == 0 and strict:
        raise ScoringError("scoring needs at least two customers, found 0")
    scored = add_scores(metrics, strict=strict, checkpoint=False, n=n, **rank_kwargs)
    return score_table(scored)


def monetary_rank(metrics: DataFrame, **rank_kwargs) -> DataFrame:
    """Exact global position of every customer by (unrounded Monetary, CustomerID)."""
    ranked = row_position(
        metrics.select("CustomerID", "Monetary"), ["Monetary", "CustomerID"], "monetary_rank", **rank_kwargs
    )
    return ranked.select("CustomerID", "Monetary", F.col("monetary_rank").cast("bigint"))


def scores_preview(scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the smallest CustomerID, in that order (a top-k, not a full sort)."""
    return scores.orderBy("CustomerID").limit(k)


