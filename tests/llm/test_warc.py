"""Archives read back in ranges of any size, against the pages that went in."""

from __future__ import annotations

import glob
import gzip
import io
import os
from collections import Counter
from hashlib import sha256

import pytest

from custvalue.llm import warc

LONG = "<p>" + "same page é " * 20
SCHEMA = "page_id long, url string, html string, payload string, refers_to long"

# Made-up pages: equal ones, short ones, odd urls, and one that imitates an archive.
PAGES = [
    (3, "http://a.example/", LONG, None, 7),
    (1, "http://b.example/x\r\ny", LONG, None, 7),
    (2, None, None, None, None),
    (4, "http://c.example/é", "", "other", None),
    (5, "u", "short", None, None),
    (6, "u", "short", None, None),
    (7, "u", "x" * 99, None, None),
    (8, "u", "x" * 99, None, None),
    (9, "u", "y" * 100, None, None),
    (10, "u", "y" * 100, None, None),
    (11, "u", "WARC/1.1\r\nWARC-Type: response\r\n\r\n\x1f\x08" * 9, None, None),
    (None, "u", LONG, None, None),
    (3, "http://a.example/", LONG, None, 7),
    (12, "u", "".join(chr(33 + i * i % 90) for i in range(200_000)), None, None),
]


@pytest.mark.parametrize("range_bytes", [1_000, 50_000, 16_000_000])
def test_every_page_comes_back_once(spark, scratch, range_bytes):
    path = os.path.join(scratch, "archive")
    warc.write_archive(spark.createDataFrame(PAGES, SCHEMA).repartition(3), path)
    first = {LONG: 1, "y" * 100: 9}
    expected = Counter()
    for page_id, url, html, _, _ in PAGES:
        body = (html or "").encode()
        repeats = first.get(html) if first.get(html, page_id) != page_id else None
        url = url and url.replace("\r\n", "%0D%0A")
        kind = "revisit" if repeats else "response"
        expected[page_id, url, kind, repeats, sha256(body).hexdigest(), len(body), None if repeats else body] += 1
    found = warc.read_archive(spark, path, range_bytes).drop("record_id").collect()
    assert Counter((*row[:-1], None if row.payload is None else bytes(row.payload)) for row in found) == expected


def test_archives_are_plain_gzip_files(spark, scratch):
    path = os.path.join(scratch, "archive")
    warc.write_archive(spark.createDataFrame(PAGES, SCHEMA), path)
    text = b"".join(gzip.open(name).read() for name in glob.glob(f"{path}/part-*"))
    assert text.count(b"WARC-Record-ID: ") == len(PAGES)


def test_an_empty_table_gives_an_archive_without_records(spark, scratch):
    path = os.path.join(scratch, "archive")
    warc.write_archive(spark.createDataFrame([], SCHEMA), path)
    assert warc.read_archive(spark, path).count() == 0


def test_false_magic_and_padding_are_passed_over():
    parts = [gzip.compress(warc.record("now", i, "u", f"page {i}", None)) for i in range(4)]
    data = warc.MAGIC + b"no member" + parts[0] + parts[1] + b"\0" * 70_000 + warc.MAGIC + parts[2] + parts[3]
    ids = [warc.parsed(found)[1] for found in warc.records(io.BytesIO(data), 0, len(data))]
    assert ids == [0, 1, 2, 3]
    for cut in range(0, len(data), 997):
        pieces = (warc.records(io.BytesIO(data), *ends) for ends in ((0, cut), (cut, len(data))))
        assert [warc.parsed(found)[1] for piece in pieces for found in piece] == ids


def test_a_record_that_is_cut_off_fails():
    data = gzip.compress(warc.record("now", 1, "u", "page " * 1000, None))[:-9]
    with pytest.raises(ValueError, match="ends within the record"):
        list(warc.records(io.BytesIO(data), 0, len(data)))
