"""Customer-value analytics on Spark.

Cleans retail invoice lines, scores every customer 1-5 on recency, frequency
and monetary value (RFM) with exact distributed quantiles, labels customers by
rule, and produces the tables behind churn and revenue reporting.

Sub-packages:

* ``functions`` - column expressions (parsing, money formatting, rounding).
* ``sources`` - readers and writers (Parquet tables, CSV files, JDBC, catalog).
* ``operators`` - DataFrame -> DataFrame building blocks (cleaning, ranking,
  scoring, segmentation, reports, profiling, approximate figures, models).
* ``plans`` - end-to-end jobs composed from the operators.
* ``streaming`` - Structured Streaming ingestion of arriving invoice files.
"""

__version__ = "0.1.0"
