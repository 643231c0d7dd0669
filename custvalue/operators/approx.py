"""Approximate figures for dashboards at scale: sketches instead of shuffles.

Distinct counts use HyperLogLog++ (``approx_count_distinct``): each task keeps
a fixed-size sketch, so a customer holding a third of the lines costs nothing
extra and nothing is shuffled by customer. Quantiles use Greenwald-Khanna
summaries (``percentile_approx``), whose rank error is at most ``n / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custvalue.config import stable
from custvalue.functions.parsing import year_month

# Relative standard deviation of the distinct-count sketch (1%; about 3 sigma stays within 3%).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_customer_count(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: estimated distinct customers with clean lines."""
    return clean.agg(F.approx_count_distinct("CustomerID", rsd).cast("double").alias("customers_estimate"))


def approx_country_customers(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers per country text (a customer counts under each of its countries)."""
    return clean.where(F.col("Country").isNotNull()).groupBy("Country").agg(
        F.approx_count_distinct("CustomerID", rsd).cast("double").alias("customers_estimate")
    )


def approx_monthly_active_customers(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct purchasing customers per calendar month."""
    return clean.groupBy(year_month("InvoiceDate").alias("YearMonth")).agg(
        F.approx_count_distinct("CustomerID", rsd).cast("double").alias("customers_estimate")
    )


def approx_metric_quartiles(metrics: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of Recency, Frequency and unrounded Monetary (values from the data)."""
    rows = []
    for name in ("Recency", "Frequency", "Monetary"):
        q = F.percentile_approx(F.col(name).cast("double"), [0.25, 0.5, 0.75], accuracy)
        rows.append(q.alias(name))
    agg = metrics.agg(*rows)
    long = F.array(
        *[F.struct(F.lit(n).alias("metric"), F.col(n).alias("qs")) for n in ("Recency", "Frequency", "Monetary")]
    )
    return agg.select(F.inline(long)).select(
        "metric", *[F.col("qs")[i].cast("double").alias(f"p{p}") for i, p in enumerate((25, 50, 75))]
    )


def _edge_positions(n: int, bins: int) -> list[int]:
    """1-based positions T_k of the last row in bins 1..k, for k = 1..bins-1."""
    return [(k * (n - 1)) // bins + 1 for k in range(1, bins)]


def approx_scores(
    metrics: DataFrame, bins: int = 5, accuracy: int = QUANTILE_ACCURACY, *, materialize: bool = True
) -> DataFrame:
    """Recency, frequency and monetary scores from quantile summaries: no sort of the customers.

    Exact scoring ranks every customer globally. Here each bin edge is located
    with a quantile summary instead: the edge's value, the exact number of
    customers below and at that value (one counting pass), and for frequency
    and revenue the customer-id split inside a tie at the edge (one more
    summary). A customer's score can then differ from the exact one only when
    its position lies within ``n / accuracy`` of an edge. Coinciding recency
    edges do not fail. Three aggregation passes, no shuffle of customers.
    ``materialize=False`` skips writing the input first when it already is a
    materialised table.
    """
    if materialize:
        metrics = stable(metrics)
    n = metrics.count()
    if n == 0:
        return metrics.select("CustomerID", *[F.lit(1).alias(c) for c in ("R_Score", "F_Score", "M_Score")])
    if n == 1:
        return metrics.select("CustomerID", F.lit(bins).alias("R_Score"), F.lit(1).alias("F_Score"), F.lit(1).alias("M_Score"))
    targets = _edge_positions(n, bins)
    fractions = [min(1.0, max(0.0, (t - 0.5) / n)) for t in targets]
    names = {"R": "Recency", "F": "Frequency", "M": "Monetary"}
    first = metrics.agg(
        *[F.percentile_approx(F.col(c), fractions, accuracy).alias(k) for k, c in names.items()]
    ).first()
    edges = {k: list(first[k]) for k in names}

    # Exact counts below and at each approximate edge value (for frequency and revenue).
    count_cols = []
    for k in ("F", "M"):
        c = F.col(names[k])
        for i, v in enumerate(edges[k]):
            count_cols.append(F.count_if(c < F.lit(v)).alias(f"{k}{i}_below"))
            count_cols.append(F.count_if(c == F.lit(v)).alias(f"{k}{i}_at"))
    counts = metrics.agg(*count_cols).first()

    # Inside a tie at an edge, split by customer id at the right fraction of the tie.
    id_cols = []
    plan = {}
    for k in ("F", "M"):
        for i, (v, t) in enumerate(zip(edges[k], targets)):
            below, at = counts[f"{k}{i}_below"], counts[f"{k}{i}_at"]
            if at == 0 or t <= below:
                plan[(k, i)] = ("lt", v)
            elif t >= below + at:
                plan[(k, i)] = ("le", v)
            else:
                frac = min(1.0, max(0.0, (t - below - 0.5) / at))
                id_cols.append(
                    F.percentile_approx(
                        F.when(F.col(names[k]) == F.lit(v), F.col("CustomerID")), frac, accuracy
                    ).alias(f"{k}{i}_id")
                )
                plan[(k, i)] = ("id", v)
    ids = metrics.agg(*id_cols).first() if id_cols else {}

    def above_edges(k: str) -> Column:
        c = F.col(names[k])
        total = F.lit(0)
        for i, v in enumerate(edges[k]):
            kind, value = plan[(k, i)]
            if kind == "lt":
                above = c >= F.lit(value)
            elif kind == "le":
                above = c > F.lit(value)
            else:
                above = (c > F.lit(value)) | ((c == F.lit(value)) & (F.col("CustomerID") > F.lit(ids[f"{k}{i}_id"])))
            total = total + F.when(above, 1).otherwise(0)
        return total

    recency_above = F.lit(0)
    for v in edges["R"]:
        recency_above = recency_above + F.when(F.col("Recency") > F.lit(v), 1).otherwise(0)
    return metrics.select(
        "CustomerID",
        (F.lit(bins) - recency_above).cast("int").alias("R_Score"),
        (F.lit(1) + above_edges("F")).cast("int").alias("F_Score"),
        (F.lit(1) + above_edges("M")).cast("int").alias("M_Score"),
    )
