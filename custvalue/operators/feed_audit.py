"""Per delivered file: deliveries, first arrival and how many records parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def feed_file_audit(feed_log: DataFrame, parsed: DataFrame) -> DataFrame:
    """Audit of delivered files.

    ``feed_log`` is the landing log (file_name, line_no, arrived_at, record),
    one row per record per delivery; ``parsed`` is the validated first
    deliveries (file_name, reason). One row per file: deliveries (distinct
    arrival times), first_arrived_at, data_records of the first delivery
    (line_no above 1), and good/bad records by the parsing rules.
    """
    per_file = feed_log.groupBy("file_name").agg(
        F.count_distinct("arrived_at").cast("int").alias("deliveries"),
        F.min("arrived_at").alias("first_arrived_at"),
    )
    first = feed_log.join(per_file.select("file_name", F.col("first_arrived_at").alias("arrived_at")), ["file_name", "arrived_at"])
    data = first.where(F.col("line_no") > 1).groupBy("file_name").agg(F.count(F.lit(1)).alias("data_records"))
    checks = parsed.groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("good_records"),
        F.count_if(F.col("reason").isNotNull()).alias("bad_records"),
    )
    return (
        per_file.join(data, "file_name", "left")
        .join(checks, "file_name", "left")
        .select(
            "file_name",
            "deliveries",
            "first_arrived_at",
            F.coalesce("data_records", F.lit(0)).cast("bigint").alias("data_records"),
            F.coalesce("good_records", F.lit(0)).cast("bigint").alias("good_records"),
            F.coalesce("bad_records", F.lit(0)).cast("bigint").alias("bad_records"),
        )
    )
