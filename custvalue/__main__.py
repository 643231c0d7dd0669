"""Run a job from the command line: ``python -m custvalue score LINES OUT`` or ``... profile LINES OUT``."""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from custvalue.functions.parsing import INVOICE_DATE_FORMAT
from custvalue.plans import jobs


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="custvalue", description="Score customers from invoice lines, or profile the lines.")
    parser.add_argument("job", choices=["score", "profile"])
    parser.add_argument("lines", help="invoice lines: a file or folder that all executors can read")
    parser.add_argument("out", help="folder for the outputs, which are replaced")
    parser.add_argument("--format", choices=["csv", "parquet"], default="csv")
    parser.add_argument("--date-format", default=INVOICE_DATE_FORMAT, help="of InvoiceDate in text (default: %(default)s)")
    parser.add_argument("--database", default=jobs.DATABASE)
    parser.add_argument("--jdbc-url", help="also replace the score table of this database")
    chosen = parser.parse_args(arguments)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(message)s")
    logging.getLogger("py4j").setLevel(logging.WARNING)
    spark = SparkSession.builder.appName(f"custvalue {chosen.job}").getOrCreate()
    if chosen.job == "profile":
        if chosen.format == "csv":
            profile = jobs.export_profiling_job(spark, chosen.lines, chosen.out, date_format=chosen.date_format)
        else:
            profile = jobs.profiling_job(spark, chosen.lines, chosen.out, lines_format=chosen.format)
        profile.show(truncate=False)
        return
    scores = jobs.scoring_job(
        spark,
        chosen.lines,
        chosen.out,
        database=chosen.database,
        lines_format=chosen.format,
        date_format=chosen.date_format,
        jdbc_url=chosen.jdbc_url,
    )
    scores.orderBy("CustomerID").show(10)


if __name__ == "__main__":
    main()
