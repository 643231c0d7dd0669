"""What customers gave back: revenue net of returns, whether their revenue tier survives it, and which purchases it undid."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custvalue.functions.money import round_half_even
from custvalue.functions.parsing import customer_id_long, line_total, nan_to_null, parse_invoice_date, price_decimal
from custvalue.operators.cleaning import passes_scoring_rules
from custvalue.operators.segments import revenue_tier

MATCH_COLUMNS = ["CustomerID", "StockCode", "returned_at", "purchased_at", "units"]
MATCH_SCHEMA = "CustomerID bigint, StockCode string, returned_at timestamp_ntz, purchased_at timestamp_ntz, units bigint"


def returned_revenue(raw: DataFrame) -> DataFrame:
    """Per customer the value of all returned units, on cancellation invoices or not."""
    price = nan_to_null("UnitPrice")
    customer = customer_id_long("CustomerID")
    taken_back = raw.where((F.col("Quantity") < 0) & (price > 0) & customer.isNotNull())
    value = line_total(-F.col("Quantity"), price_decimal("UnitPrice"))
    return taken_back.groupBy(customer.alias("CustomerID")).agg(F.sum(value).cast("decimal(38,4)").alias("returned"))


def net_revenue_tiers(totals: DataFrame, raw: DataFrame) -> DataFrame:
    """For each customer with clean sales: revenue before and after returns, and the tier of each.

    ``totals`` has CustomerID and the unrounded Monetary. Customers who only returned goods are left out.
    """
    amounts = totals.join(returned_revenue(raw), "CustomerID", "left").select(
        "CustomerID",
        F.col("Monetary").cast("decimal(38,4)").alias("gross"),
        F.coalesce("returned", F.lit(0)).cast("decimal(38,4)").alias("returned"),
    )
    net = amounts.withColumn("net", (F.col("gross") - F.col("returned")).cast("decimal(38,4)"))
    return net.select(
        "*",
        revenue_tier(round_half_even("gross", 2)).alias("RevenueTier"),
        revenue_tier(round_half_even("net", 2)).alias("net_tier"),
    )


def product_movements(raw: DataFrame) -> DataFrame:
    """Units that each customer bought and returned of a product at one time, repeats included.

    Bought units are those of clean lines; returned ones need a customer and a positive price. A purchase without a
    time cannot be placed before a return and is left out. A date that does not parse fails the job.
    """
    customer = customer_id_long("CustomerID")
    returned = (F.col("Quantity") < 0) & (nan_to_null("UnitPrice") > 0) & customer.isNotNull()
    lines = raw.where(passes_scoring_rules() | returned).select(
        customer.alias("CustomerID"), "StockCode", parse_invoice_date("InvoiceDate").alias("InvoiceDate"), "Quantity"
    )
    placed = (F.col("Quantity") > 0) & F.col("InvoiceDate").isNotNull()
    return lines.groupBy("CustomerID", "StockCode", "InvoiceDate").agg(
        F.sum(F.when(placed, F.col("Quantity")).otherwise(0)).alias("bought"),
        F.sum(F.when(F.col("Quantity") < 0, -F.col("Quantity")).otherwise(0)).alias("returned"),
    )


def _match_returns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Match rows that are sorted by customer, product and time; a product's open purchases are kept as a stack."""
    product, open_purchases = None, []
    for batch in batches:
        matches = []
        for customer, code, time, bought, returned in batch.itertuples(index=False, name=None):
            if (customer, code) != product:
                product, open_purchases = (customer, code), []
            if bought:
                open_purchases.append([time, bought])
            while returned and open_purchases:
                latest = open_purchases[-1]
                units = min(returned, latest[1])
                matches.append((customer, code, time, latest[0], units))
                returned -= units
                latest[1] -= units
                if not latest[1]:
                    open_purchases.pop()
            if returned:
                matches.append((customer, code, time, pd.NaT, returned))
        found = pd.DataFrame(matches, columns=MATCH_COLUMNS)
        yield found.astype({"returned_at": "datetime64[us]", "purchased_at": "datetime64[us]"})


def returned_purchases(raw: DataFrame) -> DataFrame:
    """Returned units with the purchases that they take back, the latest open purchase first.

    Units that find no earlier purchase have a null ``purchased_at``. Lines are added up for each time before they are
    shuffled, and products that nobody returned are dropped in the JVM. Matching then streams over the sorted rows; what
    it remembers of one customer's product is at most a number for each time at which it was bought.
    """
    product = Window.partitionBy("CustomerID", "StockCode").orderBy("InvoiceDate")
    whole = product.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    moved = product_movements(raw).withColumn("all_returned", F.sum("returned").over(whole))
    with_returns = moved.where("all_returned > 0").drop("all_returned")
    # The window has brought each product's rows together in this order; the sort states it and costs nothing more.
    in_order = with_returns.sortWithinPartitions("CustomerID", "StockCode", "InvoiceDate")
    return in_order.mapInPandas(_match_returns, MATCH_SCHEMA)
