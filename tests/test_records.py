"""CSV exports whose files are shared among tasks."""

from __future__ import annotations

import csv
import io
import os

import pytest

from custvalue.sources.records import read_csv_text
from custvalue.sources.tables import read_lines

# Made up for the test: breaks, separators and quotes inside fields, one field longer than several parts of a file.
TEXTS = ["plain", 'two\nlines, "quoted"', "", '"', '\n"\n', "a\r\nb", "c\rd", 'x",\n"y', "é\n", "long,\n" * 1500, " edge ", ",\n,"]
ROWS = [(str(n), TEXTS[n % len(TEXTS)], TEXTS[n * 7 % 11]) for n in range(96)]


def _write(folder: str, name: str, rows: list[tuple], end: str) -> None:
    text = io.StringIO(newline="")
    csv.writer(text, lineterminator=end).writerows([("id", "first\nname", "other"), *rows])
    with open(os.path.join(folder, name), "w", encoding="latin-1", newline="") as file:
        file.write(text.getvalue())


@pytest.fixture()
def small_parts(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_with_line_breaks_are_whole_wherever_a_file_is_cut(spark, scratch, small_parts, end):
    _write(scratch, "a.csv", ROWS[:60], end)
    _write(scratch, "b.csv", ROWS[60:], end)
    found = read_csv_text(spark, scratch, "ISO-8859-1")
    assert found.columns == ["id", "first\nname", "other"]
    got = sorted((int(row[0]), row[1] or "", row[2] or "") for row in found.collect())
    assert got == [(int(n), a, b) for n, a, b in ROWS]


def test_records_may_end_in_carriage_returns_alone(spark, scratch):
    with open(os.path.join(scratch, "a.csv"), "w", newline="") as file:
        file.write('id,name\r1,"red, blue"\r2,green\r')
    found = read_csv_text(spark, scratch, "ISO-8859-1")
    assert sorted(map(tuple, found.collect())) == [("1", "red, blue"), ("2", "green")]


def test_quotes_inside_plain_fields_open_nothing(spark, scratch, small_parts):
    with open(os.path.join(scratch, "a.csv"), "w") as file:
        file.write("id,size\n" + "".join(f'{n},5" pipe\n' for n in range(500)) + '500,"6"" pipe\nbent"\n')
    got = {int(row.id): row.size for row in read_csv_text(spark, scratch, "ISO-8859-1").collect()}
    assert got == {n: '5" pipe' for n in range(500)} | {500: '6" pipe\nbent'}


@pytest.mark.parametrize("text", ["plain", "two\nlines"])
def test_one_file_is_read_by_several_tasks(spark, scratch, small_parts, text):
    _write(scratch, "a.csv", [(str(n), text, "") for n in range(2000)], "\n")
    found = read_csv_text(spark, scratch, "ISO-8859-1")
    assert found.count() == 2000
    assert found.rdd.getNumPartitions() > 1


def test_scoring_reads_one_export_in_several_tasks(spark, scratch, small_parts):
    with open(os.path.join(scratch, "a.csv"), "w") as file:
        file.write("InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n")
        file.writelines(f'{n},A,"red\nmug",2,1/3/2022 6:27,1.5,7.0,Spain\n' for n in range(500))
    found = read_lines(spark, scratch, "csv")
    assert found.rdd.getNumPartitions() > 1
    assert {tuple(row)[1:] for row in found.collect()} == {("A", "red\nmug", 2, "1/3/2022 6:27", 1.5, 7.0, "Spain")}
    assert found.select("InvoiceNo").distinct().count() == 500
