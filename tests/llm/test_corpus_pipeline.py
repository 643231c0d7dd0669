"""Every stage of the pipeline on rows with nulls, empty and repeated texts, and columns that operators use."""

from __future__ import annotations

import corpus_pipeline
import pytest
from odd_rows import TEXTS, documents, empty

KEPT = {
    "known_language": {i for i, text in enumerate(TEXTS) if any(c.isalpha() for c in text or "")} | {None},
    "without_copies": set(range(len(TEXTS))) - {1, 8} | {None},
    "without_near_copies": set(range(len(TEXTS))) - {8} | {None},
    "without_personal_data": {*range(len(TEXTS)), None},
    "training_sequences": {*range(len(TEXTS)), None},
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_on_odd_rows(spark, scratch, name, stage):
    table = documents(spark).selectExpr("*", "'mine' AS spans", "1 AS component_id")
    kept = stage(spark, table, scratch)
    rows = kept.collect()
    assert {r.doc_id for r in rows} == KEPT[name]
    if name != "training_sequences":
        assert kept.columns == table.columns and {r.spans for r in rows} == {"mine"}
    none = stage(spark, empty(spark), scratch)
    assert none.count() == 0
