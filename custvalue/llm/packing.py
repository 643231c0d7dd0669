"""Packing tokenized documents into fixed-length training sequences.

The tokens of each document end with an end-of-document id. Documents longer than a sequence fill
whole sequences first; what remains of them is packed with the shorter documents:

1. Lengths are rounded up to a grid, and every way to fill a sequence with one, two or three grid
   lengths is enumerated once.
2. Non-negative least squares finds how often to repeat each way so that together they use up the
   histogram of lengths; the counts are rounded and the documents dealt out.
3. What the rounding leaves over is packed greedily, cut where a sequence ends.

Every task packs blocks of a bounded number of tokens on its own: nothing is shuffled, a frequent
length does no harm, and a lost task is simply run again. Only the last sequence of a block can be
short by more than a few grid steps.

Defined cases: a null or empty text is a document of one end id; repeated ids are packed as separate
documents; an empty table gives no pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from custvalue.llm.texts import id_and_text, release_memory, remembered, text_slices

SEQUENCE_TOKENS = 2048
GRID_TOKENS = 8
#: Tokens that a task holds at once (four bytes each).
BLOCK_TOKENS = 8_000_000
#: Distinct words whose ids a Python worker remembers at most, but for those of texts that are encoded together.
REMEMBERED_WORDS = 600_000
#: Words that are tokenized together, and what stands between them.
WORDS_AT_ONCE = 64
SEPARATOR = b"~"
#: Marks that are cut off the end of a word, so that it is tokenized once however it is followed.
MARKS = b".,;:!?$#%&*)"

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)


class WordIds(dict):
    """Token ids of white-space separated words, as little-endian 32-bit integers.

    Only for tokenizers that drop white space and never join text across it. Words that have not come up for a while
    are forgotten.
    """

    def __init__(self, path: str) -> None:
        # Spark runs a worker for each core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        found = self.tokenizer.encode(SEPARATOR.decode(), add_special_tokens=False).ids
        self.separator = found[0] if len(found) == 1 else -1
        self.marks = MARKS if self._cuts_before_marks() else b""
        self.earlier: dict[bytes, bytes] = {}

    def _cuts_before_marks(self) -> bool:
        """Whether the tokenizer itself always cuts between a letter and marks that follow it."""
        cutter, known = self.tokenizer.pre_tokenizer, self.tokenizer.get_added_tokens_decoder().values()
        if cutter is None or any(mark in token.content for token in known for mark in MARKS.decode()):
            return False
        return [span for _, span in cutter.pre_tokenize_str("a" + MARKS.decode())] == [(0, 1), (1, 1 + len(MARKS))]

    def encode(self, text: bytes) -> bytes:
        """The ids of a whole text."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[bytes]) -> list[bytes]:
        """The ids of whole texts; each distinct word is looked up once for all of them."""
        words = pc.ascii_split_whitespace(pa.array(texts, pa.large_binary()).cast(pa.large_string()))
        places = words.flatten().dictionary_encode()
        distinct = _cut(places.dictionary, range(len(places.dictionary) + 1))
        if len(self) > REMEMBERED_WORDS // 2:
            self.earlier = dict(self)
            self.clear()
        stems = [word.rstrip(self.marks) for word in distinct]
        stems = [stem if stem[-1:].isalpha() else word for stem, word in zip(stems, distinct, strict=True)]
        ends = [word[len(stem) :] for stem, word in zip(stems, distinct, strict=True)]
        unseen = []
        for word in {*stems, *ends}:
            if word not in self:
                if word in self.earlier:
                    self[word] = self.earlier[word]
                else:
                    unseen.append(word)
        for start in range(0, len(unseen), WORDS_AT_ONCE):
            self._learn(unseen[start : start + WORDS_AT_ONCE])
        found = [self[stem] + self[end] if end else self[stem] for stem, end in zip(stems, ends, strict=True)]
        ids = pa.array(found, pa.large_binary()).take(places.indices)
        return _cut(ids, words.offsets.to_numpy())

    def _learn(self, words: list[bytes]) -> None:
        """Tokenize words as one text, with separators that show where each ends."""
        text = (b" " + SEPARATOR + b" ").join(words).decode()
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        cuts = np.flatnonzero(ids == self.separator)
        if len(cuts) == len(words) - 1:
            starts, ends = [0, *(cuts + 1).tolist()], [*cuts.tolist(), len(ids)]
        else:  # a word holds the separator, or that is not a single token
            found = self.tokenizer.encode([w.decode() for w in words], is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            ends = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(words) + 1)).tolist()
            starts, ends = ends[:-1], ends[1:]
        packed = ids.tobytes()
        self.update((word, packed[4 * start : 4 * end]) for word, start, end in zip(words, starts, ends, strict=True))


def _cut(values: pa.Array, places: Sequence[int]) -> list[bytes]:
    """The values between each two places, joined. Much faster than one Arrow scalar for each value."""
    _, offsets, joined = values.buffers()
    if not len(values):
        return [b""] * (len(places) - 1)
    data, ends = joined.to_pybytes() if joined else b"", np.frombuffer(offsets, np.int64)[places].tolist()
    return [data[start:end] for start, end in zip(ends, ends[1:], strict=False)]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    end_id: int = 1,
    sequence_tokens: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per piece of a document: where it lies in its document and in its sequence, and its ids.

    ``ids`` holds little-endian unsigned 32-bit token ids. ``tokenizer_path`` must exist on every
    machine; it defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = remembered(WordIds, path)
        sequence = TaskContext.get().partitionId() << 33
        held, tokens = [], 0
        for doc_ids, texts in text_slices(batches):
            for doc_id, ids in zip(doc_ids.to_pylist(), memory.encode_all(texts), strict=True):
                ids += end
                held.append((doc_id, ids))
                tokens += len(ids) // 4
                if tokens >= BLOCK_TOKENS:
                    sequence = yield from _packed(held, sequence, sequence_tokens)
                    held, tokens = [], 0
        if held:
            yield from _packed(held, sequence, sequence_tokens)
        del held
        release_memory()

    return id_and_text(docs, id_column, text_column).mapInArrow(pack, PIECES)


def _packed(
    held: list[tuple[int, bytes]], sequence: int, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the pieces of one block; return the next free sequence number."""
    places, used = place(np.array([len(ids) // 4 for _, ids in held]), size)
    for at in range(0, len(places), 10_000):
        part = places[at : at + 10_000]
        docs = [held[k] for k in part[:, 0]]
        columns = [
            pa.array([doc_id for doc_id, _ in docs], pa.int64()),
            pa.array(part[:, 1]),
            pa.array(part[:, 2]),
            pa.array([len(ids) // 4 for _, ids in docs], pa.int64()),
            pa.array(part[:, 3] + sequence),
            pa.array(part[:, 4]),
            pa.array(
                [i[4 * s : 4 * (s + n)] for (_, i), s, n in zip(docs, part[:, 1], part[:, 2], strict=True)],
                pa.binary(),
            ),
        ]
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        yield pa.RecordBatch.from_arrays(columns, names)
    return sequence + used


def place(lengths: np.ndarray, size: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, int]:
    """Lay out documents of these lengths in sequences of ``size`` tokens.

    Returns rows of (document, start in it, length, sequence, offset in it) and the number of sequences.
    """
    rows: list[tuple[int, int, int, int, int]] = []
    used = 0
    by_step: list[list[tuple[int, int, int]]] = [[] for _ in range(size // GRID_TOKENS + 1)]
    for doc, length in enumerate(lengths.tolist()):
        for start in range(0, length - length % size, size):
            rows.append((doc, start, size, used, 0))
            used += 1
        if rest := length % size:
            by_step[-(-rest // GRID_TOKENS)].append((doc, length - rest, rest))
    ways = fillings(len(by_step) - 1)
    histogram = np.array([0, *map(len, by_step[1:])], float)
    repeats = np.rint(repeat_counts(ways, histogram)).astype(int)
    for way, count in zip(ways[repeats > 0].tolist(), repeats[repeats > 0].tolist(), strict=True):
        steps = [step for step in way if step]
        for _ in range(min([count, *(len(by_step[s]) // steps.count(s) for s in steps)])):
            offset = 0
            for step in steps:
                doc, start, length = by_step[step].pop()
                rows.append((doc, start, length, used, offset))
                offset += length
            used += 1
    offset = 0
    for doc, start, length in (piece for pieces in reversed(by_step) for piece in pieces):
        while length:
            taken = min(length, size - offset)
            rows.append((doc, start, taken, used, offset))
            start, length, offset = start + taken, length - taken, offset + taken
            if offset == size:
                used, offset = used + 1, 0
    return np.array(rows, np.int64).reshape(-1, 5), used + (offset > 0)


@lru_cache(maxsize=4)
def fillings(steps: int) -> np.ndarray:
    """Every way to write ``steps`` as one, two or three positive numbers, largest first; 0 for none."""
    third, second = np.meshgrid(np.arange(steps // 3 + 1), np.arange(steps // 2 + 1), indexing="ij")
    first = steps - second - third
    valid = (first >= second) & (second >= third)
    return np.stack([first[valid], second[valid], third[valid]], axis=1)


def repeat_counts(ways: np.ndarray, histogram: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative least squares: how often to use each way so that the lengths used match the histogram.

    Accelerated projected gradient descent. The matrix of ways is never built: a way's gradient is the
    sum of the residuals at its lengths.
    """
    x = ahead = np.zeros(len(ways))
    frequency = np.bincount(ways.ravel(), minlength=len(histogram))
    frequency[0] = 0
    step, momentum = 1 / (3 * max(frequency.max(), 1)), 1.0
    for _ in range(rounds):
        residual = np.bincount(ways.ravel(), np.repeat(ahead, 3), len(histogram)) - histogram
        residual[0] = 0
        new = np.maximum(ahead - step * residual[ways].sum(axis=1), 0)
        after = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead = new + (momentum - 1) / after * (new - x)
        x, momentum = new, after
    return x
