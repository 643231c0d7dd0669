"""Schemas of the raw, clean and scored tables, and the score table's column comments."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw invoice lines exactly as the export delivers them (nothing parsed yet).
RAW_LINES = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.StringType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.DoubleType()),
        T.StructField("Country", T.StringType()),
    ]
)

RAW_COLUMNS = [f.name for f in RAW_LINES.fields]

# Raw lines as text, the form a delivered CSV file has before typing.
RAW_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

PRICE = T.DecimalType(18, 4)
LINE_TOTAL = T.DecimalType(38, 4)
MONEY = T.DecimalType(18, 2)
STORED_MONEY = T.DecimalType(12, 2)

# The published score table (declared column types).
SCORES = T.StructType(
    [
        T.StructField("CustomerID", T.LongType()),
        T.StructField("Recency", T.IntegerType()),
        T.StructField("Frequency", T.IntegerType()),
        T.StructField("Monetary", STORED_MONEY),
        T.StructField("R_Score", T.ByteType()),
        T.StructField("F_Score", T.ByteType()),
        T.StructField("M_Score", T.ByteType()),
        T.StructField("RFM_Score", T.ByteType()),
        T.StructField("RFM_Segment", T.StringType()),
    ]
)

SCORE_COLUMNS = [f.name for f in SCORES.fields]

# Column comments stored with the score table.
SCORE_COMMENTS = {
    "CustomerID": "Customer number; declared primary key",
    "Recency": "Whole days from the customer's last purchase to the snapshot",
    "Frequency": "Number of distinct invoices",
    "Monetary": "Total revenue in pounds, rounded to 2 decimals",
    "R_Score": "Recency score 1-5, 5 = most recent",
    "F_Score": "Frequency score 1-5, 5 = most invoices",
    "M_Score": "Monetary score 1-5, 5 = highest revenue",
    "RFM_Score": "Sum of the three scores, 3-15",
    "RFM_Segment": "The three scores as digits in R, F, M order",
}

SLICER_STATES = T.StructType(
    [
        T.StructField("state_id", T.LongType()),
        T.StructField("segments", T.ArrayType(T.StringType())),
        T.StructField("tiers", T.ArrayType(T.StringType())),
    ]
)

FEED = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("record", T.StringType()),
    ]
)
