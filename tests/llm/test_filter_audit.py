"""The matrix against counting each text, and the audit against applying the filters one after another."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations
from urllib.parse import urlparse

import pyarrow.parquet as pq
from odd_rows import SCHEMA, documents, empty
from pyspark.sql import functions as F

from custvalue.llm import filter_audit
from custvalue.llm.term_matrix import term_matrix

WORDS = r"[^\x20\x09-\x0D]+"


def test_matrix_counts_every_word_once(spark):
    docs = documents(spark)
    shards = term_matrix(docs.repartition(3), ["doc_id", "text"], shard_bytes=2_000).collect()
    assert len(shards) > 3
    by_term: dict[int, set] = {}
    rows = []
    for shard in shards:
        starts = [0, *shard.ends]
        for row, start, end, words, distinct in zip(shard.rows, starts, shard.ends, shard.row_sums, shard.row_terms, strict=False):
            expected = Counter(re.findall(WORDS, row.text or ""))
            assert sorted(shard.counts[start:end]) == sorted(expected.values())
            assert (words, distinct) == (expected.total(), len(expected))
            for term, times in zip(shard.terms[start:end], shard.counts[start:end], strict=True):
                same = {word for word, n in expected.items() if n == times}
                by_term[term] = by_term.get(term, same) & same
            rows.append((row.doc_id, row.text))
    assert Counter(rows) == Counter((r.doc_id, r.text) for r in docs.collect())
    vocabulary = {word for _, text in rows for word in re.findall(WORDS, text or "")}
    assert set(by_term) == set(range(len(vocabulary))) and all(by_term.values())
    assert term_matrix(empty(spark), ["doc_id"]).count() == 0


def plain_audit(rows: list[dict], good: set, toxic: set) -> dict:
    fails = {}
    for at, row in enumerate(rows):
        text = row["text"] or ""
        words = re.findall(WORDS, text)
        earlier = [r for r in rows if (r["text"] or "") == text and r["doc_id"] is not None]
        smaller = [r for r in earlier if row["doc_id"] is None or r["doc_id"] < row["doc_id"]]
        fails[at] = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": bool(smaller),
        }
    result, shares = {}, Counter()
    for part in {row["source"] or "" for row in rows}:
        own = [at for at, row in enumerate(rows) if (row["source"] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [at for at in left if fails[at][letter]]
                failing = [at for at in own if fails[at][letter]]
                left = [at for at in left if not fails[at][letter]]
                ids = [rows[at]["doc_id"] for at in gone]
                only = sum(sum(fails[at].values()) == 1 for at in failing)
                result[part, order, step] = [
                    len(left), len(gone), len(failing) - len(gone), only, sum(i in good for i in ids), sum(i in toxic for i in ids)
                ]
                shares[part, letter] += len(gone)
    return {(part, order, step): (*row, shares[part, order[step - 1]]) for (part, order, step), row in result.items()}


def test_audit_matches_applying_the_filters_in_turn(spark):
    # Made-up texts that fail different sets of filters.
    long = " ".join(f"word{i}" for i in range(220))
    texts = [None, "", long, long + " A" * 40, long + " #", "same " * 300, long, "SHORT | TEXT", long + " #", "é " * 10, "", "ok ok ok"]
    rows = [(i, text, "en", ["s", None, "t", ""][i % 4], None, None, None) for i, text in enumerate(texts)]
    rows += [rows[2], (None, long, None, "s", None, None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame(
        [(2, 1, 0), (3, 1, 1), (5, None, 1), (8, 0, None), (8, 1, 1), (99, 1, 1)], "doc_id long, quality int, toxic int"
    )
    found = filter_audit.audit_filters(filter_audit.failed_filters(table), labels)
    expected = plain_audit([r.asDict() for r in table.collect()], {2, 3, 8}, {3, 5, 8})
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == expected
    assert found.count() == len(expected)


def test_an_empty_table_gives_an_empty_result(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(filter_audit.failed_filters(empty(spark)), labels).count() == 0


def test_stored_shards_lie_in_small_row_groups(spark):
    # Made up for the test: texts of 4 MB, all in one task, so that two fill a shard.
    word = F.transform(F.sequence(F.lit(1), F.lit(62_000)), lambda at: F.sha2(F.concat_ws("-", "id", at).cast("binary"), 256))
    texts = spark.range(0, 12, 1, 1).select("id", F.array_join(word, " ").alias("text"))
    files = [pq.ParquetFile(urlparse(path).path) for path in term_matrix(texts, ["id"]).inputFiles()]
    shards = [file.metadata for file in files if "words" in file.schema_arrow.names]
    assert sum(found.num_rows for found in shards) == 6
    assert max(found.row_group(at).num_rows for found in shards for at in range(found.num_row_groups)) <= 3
