"""Encoding texts with a SentencePiece BPE model by vectorised merges, and decoding them again.

A text is cut into segments that no merge can cross, and only segments that the worker has not met
before are encoded: their characters lie end to end in one flat array of symbols. In every round each
segment finds the pair whose merge ranks first, all segments merge theirs at once from the left, and the
array is compacted; the rounds end when no pair is left. A segment whose merges are done leaves the array. Characters without a piece of their own become byte pieces.

Defined cases: a null or empty text encodes to the end id alone and decodes to an empty text; ids are
passed through, repeated or null; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custvalue.llm.pieces import SPACE, UNKNOWN, Merges, default_model, load, merges, segments
from custvalue.llm.texts import ROWS_AT_ONCE, id_and_text, text_slices

#: Distinct segments whose ids a Python worker remembers.
REMEMBERED_SEGMENTS = 800_000
NO_PAIR = np.inf


def encode_segments(table: Merges, found: list[str]) -> list[bytes]:
    """The ids of each segment as packed 32-bit integers, all segments merging side by side."""
    symbols = table.characters[np.frombuffer("".join(found).encode("utf-32-le"), np.uint32)]
    owner = np.repeat(np.arange(len(found)), [len(segment) for segment in found])
    done_symbols, done_owner = [], []
    rank, merged = _pair_ranks(table, symbols, owner)
    while len(symbols):
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        best = np.minimum.reduceat(rank, starts)
        lengths = np.diff(np.r_[starts, len(owner)])
        active = np.repeat(best < NO_PAIR, lengths)
        done_symbols.append(symbols[~active])
        done_owner.append(owner[~active])
        hits = np.flatnonzero(active & (rank == np.repeat(best, lengths)))
        left = _apart(table, hits, owner, merged)
        symbols[left] = merged[left]
        active[left + 1] = False
        moved = np.cumsum(active) - 1
        left = moved[left]
        symbols, owner, rank, merged = symbols[active], owner[active], rank[active], merged[active]
        for changed in (left, left[left > 0] - 1):
            rank[changed], merged[changed] = _pair_ranks(table, symbols, owner, changed)
    symbols, owner = np.concatenate(done_symbols or [symbols]), np.concatenate(done_owner or [owner])
    order = np.argsort(owner, kind="stable")
    symbols, owner = symbols[order], owner[order]
    if len(symbols) and symbols.max() >= load_size(table):
        symbols, owner = _as_bytes(table, symbols, owner)
    packed, ends = symbols.astype(np.int32).tobytes(), (4 * np.searchsorted(owner, np.arange(len(found) + 1))).tolist()
    return [packed[start:end] for start, end in zip(ends, ends[1:], strict=False)]


def _apart(table: Merges, hits: np.ndarray, owner: np.ndarray, merged: np.ndarray) -> np.ndarray:
    """Of the places with a segment's best pair, those that merge in this round.

    The leftmost always does. Others do if they do not share a symbol with one before them, and if the
    new piece cannot start a merge that ranks before this one.
    """
    if not len(hits):
        return hits
    first = np.r_[True, owner[hits[1:]] != owner[hits[:-1]]]
    run = np.maximum.accumulate(np.where(np.r_[True, np.diff(hits) > 1], np.arange(len(hits)), 0))
    alternate = (np.arange(len(hits)) - run) % 2 == 0
    return hits[first | (alternate & table.last[merged[hits]])]


def load_size(table: Merges) -> int:
    """Symbols from here on have no id of their own."""
    return max(table.ids.values()) + 1


def _pair_ranks(
    table: Merges, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """How early the symbols at these places merge with their right neighbours, and into what."""
    at = np.arange(len(symbols)) if at is None else at
    after = np.minimum(at + 1, max(len(symbols) - 1, 0))
    pair = symbols[at] << 32 | np.minimum(symbols[after], 2**32 - 1)
    place = np.minimum(np.searchsorted(table.pairs, pair), len(table.pairs) - 1)
    joined = (table.pairs[place] == pair) & (owner[at] == owner[after]) & (after > at)
    return np.where(joined, table.scores[place], NO_PAIR), table.merged[place]


def _as_bytes(table: Merges, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace symbols without an id by the byte pieces of their character."""
    known = load_size(table)
    letters = {symbol: text for text, symbol in table.symbols.items() if symbol >= known}

    def spell(symbol: int) -> list[int]:
        if symbol < known:
            return [symbol]
        return table.bytes[list((letters.get(symbol) or chr(symbol - UNKNOWN)).encode())].tolist()

    spelled = list(map(spell, symbols.tolist()))
    return np.array([s for ids in spelled for s in ids]), np.repeat(owner, [len(ids) for ids in spelled])


@lru_cache(maxsize=2)
def remembered(path: str) -> dict[bytes, bytes]:
    return {}


def encode_texts(
    docs: DataFrame,
    model_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``doc_id`` and ``ids``, the text's token ids followed by the model's end id, for every row.

    ``model_path`` must exist on every machine; it defaults to ``piece_bpe_32k.model`` in
    ``$TOKENIZER_DIR``.
    """
    path = model_path or default_model()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, memory = merges(path), remembered(path)
        end = np.array([load(path).eos_id()], np.int32).tobytes()
        for ids, texts in text_slices(batches):
            if len(memory) > REMEMBERED_SEGMENTS:
                memory.clear()
            cut = [segments(text) for text in texts]
            new = list({segment for found in cut for segment in found if segment not in memory})
            spelled = [segment.decode().replace(" ", SPACE) for segment in new]
            memory.update(zip(new, encode_segments(table, spelled), strict=True) if new else ())
            rows = [b"".join(map(memory.__getitem__, found)) + end for found in cut]
            offsets = (np.cumsum([0, *map(len, rows)]) // 4).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), np.int32)))
            yield pa.RecordBatch.from_arrays([ids, lists], ["doc_id", "ids"])

    return id_and_text(docs, id_column, text_column).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_texts(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """The rows of ``encoded`` (``doc_id``, ``ids``) with ``text``, as the model decodes the ids."""
    path = model_path or default_model()

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(path)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                lists = part.column(1).fill_null([])
                ends, ids = lists.offsets.to_numpy().tolist(), lists.values.to_numpy()
                texts = [model.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:], strict=False)]
                columns = [part.column(0), part.column(1), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(
        decode, "doc_id long, ids array<int>, text string"
    )
