"""Exact and near duplicates against comparing every pair."""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import combinations

import pytest
from odd_rows import TEXTS, documents, empty
from pyspark.sql import functions as F

from custvalue.llm import exact_dedup, jaccard_join


def test_exact_groups(spark):
    rows = exact_dedup.exact_duplicates(documents(spark)).collect()
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in TEXTS]
    assert len(rows) == len(TEXTS) + 3
    for row in rows:
        if row.doc_id is not None:
            own = plain[row.doc_id]
            size = plain.count(own) + (own == plain[-1]) + (own == "")
            assert (row.keep_id, row.group_size, row.kept) == (plain.index(own), size, row.doc_id == plain.index(own))
            assert row.text_sha256 == hashlib.sha256(own.encode()).hexdigest()
    kept = exact_dedup.drop_exact_duplicates(documents(spark))
    assert kept.columns == documents(spark).columns
    first = {(i, TEXTS[i]) for i in range(len(TEXTS)) if plain.index(plain[i]) == i}
    assert {(r.doc_id, r.text) for r in kept.where("doc_id is not null").collect()} == first
    assert [r.text for r in kept.where("doc_id is null").collect()] == ["no id"]
    assert exact_dedup.exact_duplicates(empty(spark)).count() == 0


def test_frequent_and_rare_groups_agree(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "HEAVY_LIMIT", 2)
    monkeypatch.setattr(exact_dedup, "SKETCH_COUNTERS", 8)
    texts = ["common"] * 300 + [f"text {i % 60}" for i in range(200)]
    rows = exact_dedup.exact_duplicates(documents(spark, texts)).where("doc_id is not null").collect()
    assert {(r.doc_id, r.keep_id) for r in rows} == {(i, texts.index(text)) for i, text in enumerate(texts)}


def test_rows_stay_whole_when_the_sketch_varies(spark, monkeypatch):
    named = exact_dedup._frequent_groups
    chance = F.udf(lambda: os.urandom(1)[0] < 128, "boolean").asNondeterministic()
    monkeypatch.setattr(exact_dedup, "_frequent_groups", lambda digests: named(digests).where(chance()))
    reuse = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        texts = [f"text {i % 40}" for i in range(120)]
        rows = exact_dedup.exact_duplicates(documents(spark, texts)).where("doc_id < 119").collect()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", reuse)
    assert sorted((r.doc_id, r.keep_id) for r in rows) == [(i, i % 40) for i in range(119)]


def near_copies(groups: int, copies: int) -> list[str | None]:
    """Made-up texts: each group has one base text, of which every copy changes a few words."""
    draw = random.Random(groups * copies)
    texts: list[str | None] = [None, "", "short", "SHORT", "two words"]
    for _ in range(groups):
        base = [f"w{draw.randrange(400)}" for _ in range(draw.randint(60, 140))]
        for _ in range(copies):
            words = list(base)
            for _ in range(draw.randint(0, 5)):
                words[draw.randrange(len(words))] = f"v{draw.randrange(10_000)}"
            texts.append(" ".join(words))
    return texts


def components_of_all_pairs(texts: list[str | None], n: int, percent: int) -> list[int]:
    words = [(text or "").lower().split() for text in texts]
    sets = [{tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, min(len(w), 1)))} for w in words]
    first = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((first[a], first[b]))
            first = [low if x == high else x for x in first]
    return first


@pytest.mark.parametrize(("groups", "copies", "n", "percent"), [(12, 6, 4, 85), (2, 150, 5, 80)])
def test_components_match_comparing_all_pairs(spark, groups, copies, n, percent):
    texts = near_copies(groups, copies)
    rows = jaccard_join.near_duplicates(documents(spark, texts), n, percent).where("doc_id is not null").collect()
    assert {(r.doc_id, r.component_id) for r in rows} == set(enumerate(components_of_all_pairs(texts, n, percent)))


def test_members_that_hubs_miss_are_found(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 8)
    monkeypatch.setattr(jaccard_join, "HUBS", 1)
    texts = near_copies(3, 60)
    rows = jaccard_join.near_duplicates(documents(spark, texts), 4, 85).where("doc_id is not null").collect()
    expected = components_of_all_pairs(texts, 4, 85)
    assert {(r.doc_id, r.component_id) for r in rows} == set(enumerate(expected))


def test_odd_rows_and_empty_tables(spark):
    kept = jaccard_join.drop_near_duplicates(documents(spark))
    assert kept.columns == documents(spark).columns
    assert {r.doc_id for r in kept.collect()} == {None, *range(len(TEXTS))} - {8}
    assert jaccard_join.near_duplicates(empty(spark)).count() == 0


def test_long_chains_become_one_component(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(101, 100)], "a long, b long")
    found = {r.node: r.component for r in jaccard_join.components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
