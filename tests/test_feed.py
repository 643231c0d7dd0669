"""Delivered CSV files: parsing rules, quarantine, record numbers, streaming restarts."""

from __future__ import annotations

import os
import time
from decimal import Decimal

from custvalue.sources import feed

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"

# Invented records covering quoting, null tokens and each reason a record can fail.
FILE_A = [
    HEADER,
    '7000001,22423,"7"" FRAME, £ GOLD",2,3/7/2023 9:05,1.25,143229.0,United Kingdom',
    '7000001,22424,"LINE ONE\nLINE TWO",1,3/7/2023 9:05,NA,143229.0," Eire "',
    "7000002,22425,LANTERN,12 pcs,3/7/2023 10:00,1.00,1.0,France",
    "7000003,22426,LANTERN,1,yesterday,1.00,1.0,France",
    "7000004,22427,LANTERN,1,13/7/2023 10:00,1.00,1.0,France",
    "7000005,22428,LANTERN,1,3/7/2023 10:00,1.00001,1.0,France",
    "7000006,22429,LANTERN,1,3/7/2023 10:00,1.00,abc,France",
    "7000007,22430,LANTERN,1,3/7/2023 10:00",
    "7000008,22431,LANTERN,2,3/8/2023 11:00,0.50,,NULL",
    "C7000009,22432,LANTERN,-2,3/8/2023 11:00,0.50,5.0,France",
]
FILE_B = [HEADER, "7000010,22433,CANDLE,3,3/9/2023 8:00,2.00,5.0,France", "7000011,22434,CANDLE,1,3/9/2023 8:30,2.00,6.0,Spain"]


def _write(root, name, lines, when=None):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="latin-1", newline="") as fh:
        fh.write("\n".join(lines) + "\n")
    if when is not None:
        os.utime(path, (when, when))


def test_parse_rules_and_record_numbers(spark, scratch):
    _write(scratch, "incoming/2023/03/08/lines-000-000001.csv", FILE_A)
    parsed = feed.parse_feed(feed.read_feed_files(spark, scratch))
    rows = {r.line_no: r for r in parsed.collect()}
    assert sorted(rows) == list(range(2, 12))
    assert all(r.file_name == "incoming/2023/03/08/lines-000-000001.csv" for r in rows.values())
    assert rows[2].Description == '7" FRAME, £ GOLD' and rows[2].UnitPrice == Decimal("1.2500")
    assert rows[2].CustomerID == 143229 and rows[2].reason is None
    assert rows[3].Description == "LINE ONE\nLINE TWO" and rows[3].UnitPrice is None and rows[3].Country == " Eire "
    reasons = {n: rows[n].reason for n in range(4, 10)}
    assert reasons == {4: "bad_quantity", 5: "bad_date", 6: "bad_date", 7: "bad_price", 8: "bad_customer", 9: "field_count"}
    assert rows[9].record == "7000007,22430,LANTERN,1,3/7/2023 10:00"
    assert rows[10].CustomerID is None and rows[10].Country is None and rows[10].reason is None
    good, bad = feed.good_records(parsed).count(), feed.bad_records(parsed).count()
    assert good + bad == 10 and bad == 6
    clean = feed.clean_feed_lines(feed.good_records(parsed))
    assert [r.line_no for r in clean.collect()] == [2]


def _csv_field(text: str) -> str:
    if any(ch in text for ch in ',"\n') or text != text.strip():
        return '"' + text.replace('"', '""') + '"'
    return text


def test_random_records_match_python_csv(spark, scratch):
    import csv
    import io
    import random

    rnd = random.Random(11)
    alphabet = ["A", "b", " ", ",", '"', "\n", "£", "½", "7", "-"]
    records = []
    for i in range(120):
        n = rnd.choice([8, 8, 8, 7, 9])
        fields = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 6))) for _ in range(n)]
        fields[0] = f"8{i:06d}"
        records.append(",".join(_csv_field(f) for f in fields))
    # Invented records exercising quoting, commas, quotes and line breaks inside fields.
    _write(scratch, "incoming/2023/05/01/lines-000-000009.csv", [HEADER, *records])
    parsed = {r.line_no: r for r in feed.parse_feed(feed.read_feed_files(spark, scratch)).collect()}
    assert sorted(parsed) == list(range(2, len(records) + 2))
    for line_no, text in enumerate(records, start=2):
        expected = next(csv.reader(io.StringIO(text)))
        row = parsed[line_no]
        assert row.record == text
        assert (row.reason == "field_count") == (len(expected) != 8)
        if len(expected) == 8:
            nulls = {"", "NA", "N/A", "NULL", "NaN", "nan", "null", "None"}
            assert row.InvoiceNo == expected[0]
            assert row.StockCode == (None if expected[1] in nulls else expected[1])
            assert row.Description == (None if expected[2] in nulls else expected[2])
            assert row.Country == (None if expected[7] in nulls else expected[7])


def test_extreme_records_parse_or_land_in_quarantine(spark, scratch):
    # Invented records at the limits of what a field can hold.
    long_text = 'A ""quoted"" note, ' * 5_500
    records = [
        f'7200001,22423,"{long_text}",1,3/7/2023 9:05,1.25,1.0,France',
        "7200002,22423,PRICE,1,3/7/2023 9:05,123456789012345,1.0,France",
        "7200003,22423,CUSTOMER,1,3/7/2023 9:05,1.25,12345678901234567890,France",
        "7200004,22423,DECIMALS,1,3/7/2023 9:05,1.0000000000001,1.0,France",
        "7200005,22423,WIDE" + "," * 29,
        "",
        "7200006,22423,ZEROS,1,3/7/2023 9:05,1.250000,1.0,France",
        '7200007,22423,7" FRAME,1,3/7/2023 9:05,1.25e1,1.0,France',
    ]
    _write(scratch, "incoming/2023/03/08/lines-000-000005.csv", [HEADER, *records])
    rows = {r.line_no: r for r in feed.parse_feed(feed.read_feed_files(spark, scratch)).collect()}
    reasons = [None, "bad_price", "bad_customer", "bad_price", "field_count", "field_count", None, None]
    assert {n: r.reason for n, r in rows.items()} == dict(enumerate(reasons, start=2))
    assert rows[2].Description == long_text.replace('""', '"') and len(long_text) > 100_000
    assert [rows[n].record for n in range(3, 10)] == records[1:]
    assert (rows[8].UnitPrice, rows[9].UnitPrice) == (Decimal("1.2500"), Decimal("12.5000"))
    assert rows[9].Description == '7" FRAME'


def most_tasks(spark, query):
    """Tasks of the largest stage that a finished streaming query has run."""
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup(str(query.runId)) for stage in tracker.getJobInfo(job).stageIds]
    return max(tracker.getStageInfo(stage).numTasks for stage in stages)


def test_invoice_times_are_cast_in_one_step(spark):
    from custvalue.functions.parsing import try_parse_invoice_date

    good = {"2/29/2024 9:05": "2024-02-29 09:05:00", "12/31/0001 23:59": "0001-12-31 23:59:00", "3/12/2023 2:30": "2023-03-12 02:30:00"}
    bad = ["2/29/2023 9:05", "13/1/2023 9:05", "1/1/2023 24:00", "1/1/2023 9:60", "1/1/23 9:05", "2023-1-1 9:05", "1/1/2023", ""]
    texts = spark.createDataFrame([(text,) for text in [*good, *bad]], "text string")
    parsed = texts.select("text", try_parse_invoice_date("text").alias("time"))
    assert {row.text: row.time and str(row.time) for row in parsed.collect()} == good | dict.fromkeys(bad)
    # Cutting the text into its fields takes two to three times as long.
    assert "split(" not in parsed._jdf.queryExecution().optimizedPlan().toString()
