"""The distributed manifest against one built from plain lists."""

from __future__ import annotations

from hashlib import sha256

import pytest
from odd_rows import SCHEMA, documents, empty
from pyspark.sql import functions as F

from custvalue.llm import dataset_manifest


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root and, for every leaf, the siblings on its way up."""
    siblings: list[list[str]] = [[] for _ in leaves]
    level, place = leaves, list(range(len(leaves)))
    while len(level) > 1:
        for leaf, at in enumerate(place):
            first = at - at % 2
            siblings[leaf] += [level[k] for k in range(first, min(first + 2, len(level))) if k != at]
        level = [h(*level[k : k + 2]) for k in range(0, len(level), 2)]
        place = [at // 2 for at in place]
    return level[0], siblings


def plain_manifest(rows: list[dict]) -> dict:
    """Per (id, leaf): subroot, root and siblings."""
    def leaf(row):
        values = [row[name] for name in dataset_manifest.DOCUMENT_COLUMNS]
        return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    groups: dict = {}
    for row in rows:
        groups.setdefault(row["lang"], []).append((row["doc_id"] is not None, row["doc_id"] or 0, leaf(row)))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: plain_tree([leaf for _, _, leaf in sorted(groups[lang])]) for lang in order}
    root, above = plain_tree([trees[lang][0] for lang in order])
    return {
        (doc_id if known else None, leaf): (trees[lang][0], root, "".join(own + above[at]))
        for at, lang in enumerate(order)
        for (known, doc_id, leaf), own in zip(sorted(groups[lang]), trees[lang][1], strict=True)
    }


@pytest.mark.parametrize("levels", [12, 2, 1])
def test_manifest_matches_plain_trees_at_any_block_size(spark, levels):
    langs = [None, "", "de", "en", "en", "en", "é"]
    rows = [(i * 7 % 61, f"text {i}" if i % 5 else None, langs[i % 7], "s", i if i % 4 else None, None, None) for i in range(61)]
    table = spark.createDataFrame(rows, SCHEMA).withColumn(
        "arrived", F.when(F.col("doc_id") % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    )
    expected = plain_manifest([r.asDict() for r in table.collect()])
    sizes = {r.doc_id: r.n_chars for r in table.collect()}
    found = dataset_manifest.verify_rows(table, {"n_chars": "arrived"}, block_levels=levels).collect()
    assert len(found) == 61
    for r in found:
        siblings = r.proof.translate(str.maketrans("", "", "lr-"))
        assert (r.subroot, r.root, siblings) == expected[r.doc_id, r.leaf]
        changed = r.doc_id % 7 == 0 and sizes[r.doc_id] is not None
        assert r.verified == (not changed) == (r.folded_root == r.root)


def test_odd_rows_and_empty_tables(spark):
    table = documents(spark)
    expected = plain_manifest([r.asDict() for r in table.collect()])
    found = dataset_manifest.verify_rows(table).collect()
    assert len(found) == table.count() and all(r.verified for r in found)
    assert {(r.doc_id, r.leaf): (r.subroot, r.root) for r in found} == {k: v[:2] for k, v in expected.items()}
    assert dataset_manifest.verify_rows(empty(spark)).count() == 0
