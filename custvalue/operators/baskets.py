"""Products bought together, and offers for the customers who are worth an upsell.

Pairs grow with the square of an invoice, so rare products go first: a pair can only be frequent if both of its
products are. Invoices are then reduced to their frequent products, of which there are few (at a support of one in a
hundred and invoices of twenty products on average, at most two thousand). An invoice with thousands of lines forms
pairs of its frequent products only.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custvalue.config import stable
from custvalue.functions.parsing import customer_id_long
from custvalue.operators.cleaning import passes_scoring_rules

LEAST_SUPPORT = Decimal("0.01")
OFFERS = 5


def invoice_products(raw: DataFrame) -> DataFrame:
    """CustomerID, InvoiceNo and StockCode of the clean lines, repeated ones too; texts are taken exactly as given."""
    return raw.where(passes_scoring_rules()).select(
        customer_id_long("CustomerID").alias("CustomerID"), "InvoiceNo", "StockCode"
    )


def product_pairs(bought: DataFrame, least_support: Decimal = LEAST_SUPPORT) -> DataFrame:
    """Ordered pairs of products that share at least ``least_support`` of all invoices.

    ``bought`` has InvoiceNo and StockCode and is read several times, so it should be stored; repeated lines count once,
    and lines without an invoice number take no part. Returns product, companion, invoices (with both), support,
    confidence (share of the product's invoices that have the companion) and lift (confidence over the companion's share
    of all invoices).
    """
    lines = bought.where("InvoiceNo is not null").select("InvoiceNo", "StockCode")
    total = lines.agg(F.count_distinct("InvoiceNo")).first()[0]
    # Compared exactly, as decimals: a float bound could lose pairs that lie on it.
    frequent = F.col("invoices") >= F.lit(total * least_support)
    # A product is on no more invoices than lines, so those with too few lines go before invoices are put together.
    counts = F.count(F.lit(1)).alias("invoices")
    likely = stable(lines.groupBy("StockCode").agg(counts).where(frequent).select("StockCode"))
    baskets = stable(lines.join(likely, "StockCode", "left_semi").distinct())
    # Numbers are cheaper to pair and count than texts. By the support bound few products are frequent; the planner sees
    # the stored table's size.
    products = stable(
        baskets.groupBy("StockCode").agg(counts).where(frequent).withColumn("number", F.monotonically_increasing_id())
    )
    kept = baskets.join(products.select("StockCode", "number"), "StockCode")
    pairs = kept.select("InvoiceNo", F.col("number").alias("a")).join(
        kept.select("InvoiceNo", F.col("number").alias("b")), "InvoiceNo"
    )
    counted = stable(pairs.where("a < b").groupBy("a", "b").agg(counts).where(frequent))
    both_ways = counted.unionByName(counted.toDF("b", "a", "invoices"))
    return (
        both_ways.join(products.toDF("product", "with_product", "a"), "a")
        .join(products.toDF("companion", "with_companion", "b"), "b")
        .select(
            "product",
            "companion",
            "invoices",
            (F.col("invoices") / F.lit(total)).alias("support"),
            (F.col("invoices") / F.col("with_product")).alias("confidence"),
            (F.col("invoices") / F.col("with_product") / (F.col("with_companion") / F.lit(total))).alias("lift"),
        )
    )


def upsell_offers(bought: DataFrame, customers: DataFrame, pairs: DataFrame, k: int = OFFERS) -> DataFrame:
    """For each of ``customers`` the ``k`` products they are most likely to add to what they buy.

    A candidate is a companion, in ``pairs``, of something the customer has bought, but has not been bought itself. Its
    score is the highest confidence that leads to it. Ties go to the smaller StockCode.
    """
    chosen = customers.select("CustomerID").distinct()
    owned = stable(bought.select("CustomerID", "StockCode").join(chosen, "CustomerID", "left_semi").distinct())
    rules = pairs.select(F.col("product").alias("StockCode"), "companion", "confidence")
    # Combined before the shuffle: a customer has at most one row for each companion, however much they buy.
    candidates = owned.join(rules, "StockCode").groupBy("CustomerID", "companion").agg(F.max("confidence").alias("score"))
    new = candidates.withColumnRenamed("companion", "StockCode").join(owned, ["CustomerID", "StockCode"], "left_anti")
    best = Window.partitionBy("CustomerID").orderBy(F.desc("score"), "StockCode")
    return (
        new.withColumn("offer_rank", F.row_number().over(best))
        .where(F.col("offer_rank") <= k)
        .select("CustomerID", "offer_rank", "StockCode", "score")
    )
