"""Counting the tokens of texts without encoding most of their words.

Many words are a single piece of the vocabulary. Which ones really come out as one token is proved once
per worker by encoding every piece on its own. Texts are then cut into segments that no merge can cross:
a segment found in that table counts as one token at once, and only the others go through the merges,
each distinct one once while the worker remembers it.

Defined cases: a null or empty text has no tokens; ids are passed through, repeated or null; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from custvalue.llm.pieces import SPACE, default_model, is_normal, load, segments
from custvalue.llm.texts import id_and_text, text_slices

#: Distinct segments whose counts a Python worker remembers.
REMEMBERED_SEGMENTS = 1_000_000


def whole_tokens(path: str) -> dict[bytes, int]:
    """Every vocabulary string, as a segment of a text, that the model encodes as exactly one token."""
    model = load(path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if is_normal(model, i)]
    found = [piece.replace(SPACE, " ").encode() for piece in pieces]
    return {segment: 1 for segment in found if merged_count(path, segment) == 1}


def merged_count(path: str, segment: bytes) -> int:
    """Tokens of one segment after all merges.

    The model puts a space before every text. It stands for the segment's own first space, or is kept
    apart by a line feed, and then both are left out of the count.
    """
    if segment.startswith(b" ") and segment != b" ":
        return len(load(path).encode(segment[1:].decode()))
    if segment == b" ":
        return 1
    return len(load(path).encode("\n" + segment.decode())) - 2


class SegmentCounts(dict):
    """Tokens per segment: the proved whole tokens first, others as they are met."""

    def __init__(self, path: str) -> None:
        self.path = path
        self.whole = whole_tokens(path)
        super().__init__(self.whole)

    def __missing__(self, segment: bytes) -> int:
        self[segment] = count = merged_count(self.path, segment)
        return count

    def trim(self) -> None:
        if len(self) > REMEMBERED_SEGMENTS:
            self.clear()
            self.update(self.whole)


@lru_cache(maxsize=2)
def segment_counts(path: str) -> SegmentCounts:
    return SegmentCounts(path)


def count_tokens(
    docs: DataFrame,
    model_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``doc_id``, the text's size in UTF-8 bytes and its number of tokens, for every row.

    ``model_path`` must exist on every machine; it defaults to ``piece_bpe_32k.model`` in
    ``$TOKENIZER_DIR``.
    """
    path = model_path or default_model()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = segment_counts(path)
        for ids, texts in text_slices(batches):
            known.trim()
            tokens = [sum(map(known.__getitem__, segments(text))) for text in texts]
            columns = [ids, pa.array(map(len, texts), pa.int64()), pa.array(tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    return id_and_text(docs, id_column, text_column).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long"
    )
