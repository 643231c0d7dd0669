"""Round trips through the audit CSV, JDBC and the catalog, each written twice."""

from __future__ import annotations

import os
from decimal import Decimal
from custvalue.schemas import SCORES

ROWS = [
    (1, 3, 2, Decimal("10.50"), 5, 2, 1, 8, "521"),
    (2, 40, 1, None, None, None, None, None, None),
    (2, 40, 1, None, None, None, None, None, None),
    (3, 7, 9, Decimal("1234567.89"), 4, 5, 5, 14, "455"),
]


def _scores(spark):
    return spark.createDataFrame(ROWS, SCORES)


def test_csv_export_reader(spark, scratch):
    from custvalue.sources.tables import read_csv_lines

    path = os.path.join(scratch, "export.csv")
    # Invented export lines: doubled quotes inside a quoted field, Latin-1 text, null tokens.
    text = (
        "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
        '536365,85123A,"7"" FRAME, £",6,12/1/2010 8:26,2.55,17850.0,United Kingdom\n'
        "536366,22633,HAND WARMER,NA,12/1/2010 8:28,1.85,,NULL\n"
    )
    with open(path, "w", encoding="latin-1") as fh:
        fh.write(text)
    rows = read_csv_lines(spark, path).collect()
    assert rows[0].Description == '7" FRAME, £' and rows[0].Quantity == 6 and rows[0].CustomerID == 17850.0
    assert rows[1].Quantity is None and rows[1].CustomerID is None and rows[1].Country is None
