"""Token counts, ids and packed pieces against the tokenizers' own libraries."""

from __future__ import annotations

import os
import random
import subprocess
import sys
import weakref

import numpy as np
import pytest
from odd_rows import documents, empty
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from custvalue.llm import jaccard_join, packing, piece_codec, pieces, token_counts
from custvalue.llm.texts import remembered

WORD_MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def mixed_texts() -> list[str | None]:
    from odd_rows import TEXTS

    draw = random.Random(5)
    letters = "abcdet  \n▁<>é😀中ñ=-'\".,0123\t"
    return TEXTS + ["".join(draw.choice(letters) for _ in range(draw.randint(1, 80))) for _ in range(500)]


def test_ids_and_decoded_text_match_the_library(spark, mixed_texts):
    model = SentencePieceProcessor(model_file=pieces.default_model())
    docs = documents(spark, mixed_texts)
    for row in piece_codec.decode_texts(piece_codec.encode_texts(docs)).collect():
        text = mixed_texts[row.doc_id] or "" if row.doc_id is not None else None
        if text is not None:
            assert row.ids == [*model.encode(text), model.eos_id()]
            assert row.text == model.decode(row.ids)


def test_counts_match_the_library(spark, mixed_texts):
    model = SentencePieceProcessor(model_file=pieces.default_model())
    rows = token_counts.count_tokens(documents(spark, mixed_texts)).collect()
    assert len(rows) == len(mixed_texts) + 3
    for row in rows:
        if row.doc_id is not None:
            text = mixed_texts[row.doc_id] or ""
            assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(model.encode(text)))


def test_packed_pieces_hold_every_token_once(spark, mixed_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = documents(spark, mixed_texts).where("doc_id is not null").dropDuplicates(["doc_id"]).coalesce(1)
    rows = packing.pack_documents(docs, path).collect()
    found: dict[int, dict[int, bytes]] = {}
    filled: dict[int, list[tuple[int, int]]] = {}
    for row in rows:
        assert len(row.ids) == 4 * row.length
        found.setdefault(row.doc_id, {})[row.start] = bytes(row.ids)
        filled.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for doc, text in enumerate(mixed_texts):
        joined = np.frombuffer(b"".join(found[doc][start] for start in sorted(found[doc])), "<u4")
        assert joined.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for places in filled.values():
        ends = [0, *(offset + length for offset, length in sorted(places))]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 2048


def test_packing_leaves_little_room():
    lengths = np.maximum(1, np.random.default_rng(2).lognormal(6.3, 1, 5_000)).astype(int)
    places, used = packing.place(lengths)
    assert places[:, 2].sum() == lengths.sum()
    assert lengths.sum() / (used * 2048) > 0.99
    same, used = packing.place(np.full(3_000, 700))
    assert used <= 1_500 and same[:, 2].sum() == 2_100_000


def test_empty_tables(spark):
    none = empty(spark)
    assert packing.pack_documents(none).count() == 0
    assert token_counts.count_tokens(none).count() == 0
    assert piece_codec.decode_texts(piece_codec.encode_texts(none)).count() == 0


def test_words_that_were_forgotten_get_the_same_ids(monkeypatch, mixed_texts):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 100)
    library, words = Tokenizer.from_file(WORD_MODEL), packing.WordIds(WORD_MODEL)
    for text in [text or "" for text in mixed_texts]:
        ids = np.frombuffer(words.encode(text.encode()), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
    most = max(len((text or "").split()) for text in mixed_texts)
    assert len(words) + len(words.earlier) <= 100 + 2 * (most + 1)


def test_remembered_words_make_way_for_another_operator():
    kept = weakref.ref(remembered(packing.WordIds, WORD_MODEL))
    assert kept() is remembered(packing.WordIds, WORD_MODEL)
    assert list(jaccard_join._slices([])) == []
    assert kept() is None


@pytest.mark.parametrize("separator", [b"~", b"~a", b" "])
def test_texts_encoded_together_match_the_library(monkeypatch, mixed_texts, separator):
    monkeypatch.setattr(packing, "SEPARATOR", separator)
    library, words = Tokenizer.from_file(WORD_MODEL), packing.WordIds(WORD_MODEL)
    # Made up: words that hold, or are, what separates words while they are tokenized.
    texts = ["", "~", "a ~ b", "x~~y ~z <|endoftext|> a", "\u1fefa ~\u0301 \u0301b", " \n "] + [text or "" for text in mixed_texts]
    for text, ids in zip(texts, words.encode_all([text.encode() for text in texts]), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert words.encode_all([]) == [] and words.encode_all([b"", b" "]) == [b"", b""]


def test_freed_memory_goes_back_to_the_system():
    code = """
import re
from custvalue.llm import jaccard_join

def used():
    return int(re.search(r"Anonymous: +([0-9]+)", open("/proc/self/smaps_rollup").read())[1])

before = used()
blocks = [b"x" * (2_000 + n % 7) for n in range(50_000)]
most = used()
last = blocks.pop()
del blocks
list(jaccard_join._slices([]))
print((used() - before) / (most - before))
"""
    kept = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True, timeout=300).stdout
    assert float(kept) < 0.5
