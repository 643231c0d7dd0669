"""Language identification in two steps: the language family first, then the language within it.

Texts are described by the frequencies of their hashed three-byte windows, lower-cased and without
digits and punctuation. One linear support vector machine separates each pair of families, and one each
pair of languages inside a family; the most wins decide. Closely related languages are thus told apart
by machines that have seen nothing else.

The machines learn from a bounded sample of labelled rows, ``SAMPLE_ROWS`` for each language on average,
chosen by a hash; their texts are turned into features on the executors. Every text is predicted whole.

Defined cases: a null text, or one without letters, is ``und`` with score 0; so is everything if no row
has a label. Ids are passed through, repeated or null; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custvalue.llm.texts import ROWS_AT_ONCE, id_and_text, release_memory, remembered, text_slices

FEATURES = 4096
SAMPLE_ROWS = 1_000
UNDETERMINED = "und"
#: Texts with a lower score count as written in a language that the model has not learned. The bound was chosen on
#: texts held out of training: with any one of four languages left out, at least 97 % of its texts score less; of
#: texts in learned languages fewer than 1 % do.
LEAST_SCORE = 0.88
#: Related languages by ISO 639-1 code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "uk", "pl", "cs", "bg", "sr"),
}
LETTER = re.compile(r"[^\W\d_]")
#: Letters stay, also those of more than one byte; anything else becomes a space.
LETTERS_ONLY = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))

Machines = dict[tuple[str, str], np.ndarray]


def features(text: bytes) -> np.ndarray:
    """Square roots of the window frequencies: a vector of length one."""
    spaced = b" " + b" ".join(text.decode().lower().encode().translate(LETTERS_ONLY).split()) + b" "
    b = np.frombuffer(spaced, np.uint8).astype(np.uint32)
    hashed = ((b[:-2] * 7919 + b[1:-1]) * 7919 + b[2:]) * np.uint32(2654435761) >> np.uint32(20)
    counts = np.bincount(hashed, minlength=FEATURES)
    return np.sqrt(counts / max(counts.sum(), 1)).astype(np.float32)


def train(x: np.ndarray, sides: np.ndarray, rounds: int = 200, weight: float = 1e-4) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, both sides weighted alike; bias last."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    shares = np.where(sides > 0, 0.5 / max((sides > 0).sum(), 1), 0.5 / max((sides < 0).sum(), 1))
    w = ahead = np.zeros(x.shape[1], np.float32)
    step, momentum = 1 / (4 + weight), 1.0
    for _ in range(rounds):
        short = np.maximum(1 - sides * (x @ ahead), 0) * shares * sides
        new = ahead + step * (2 * (short.astype(np.float32) @ x) - weight * ahead)
        after = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead, w, momentum = new + np.float32((momentum - 1) / after) * (new - w), new, after
    return w


def machines(x: np.ndarray, names: np.ndarray) -> Machines:
    """One machine for each pair of names; positive values speak for the first."""
    found = {}
    for first, second in combinations(sorted(set(names.tolist())), 2):
        rows = (names == first) | (names == second)
        found[first, second] = train(x[rows], np.where(names[rows] == first, 1.0, -1.0))
    return found


def winner(x: np.ndarray, names: list[str], pairs: Machines) -> tuple[str, float]:
    """The name with the most won pairs, of equals the one with the larger margins, and its weakest score."""
    wins = {name: [0, 0.0, 1.0] for name in names}
    for first, second in combinations(names, 2):
        w = pairs[first, second]
        margin = float(x @ w[:-1] + w[-1])
        chance = 1 / (1 + np.exp(-4 * margin))
        for name, side, score in ((first, margin, chance), (second, -margin, 1 - chance)):
            won, total, least = wins[name]
            wins[name] = [won + (side > 0), total + side, min(least, score)]
    best = max(names, key=lambda name: wins[name][:2])
    return best, float(wins[best][2])


class LanguageModel:
    """Machines between families, and between the languages of each family."""

    def __init__(self, x: np.ndarray, langs: np.ndarray, families: dict[str, tuple[str, ...]]) -> None:
        family_of = {lang: family for family, members in families.items() for lang in members}
        named = np.array([family_of.get(lang, f"only {lang}") for lang in langs.tolist()], object)
        self.members = {f: sorted(set(langs[named == f].tolist())) for f in sorted(set(named.tolist()))}
        self.families = machines(x, named)
        self.languages: Machines = {}
        for family in self.members:
            self.languages |= machines(x[named == family], langs[named == family])

    def predict(self, text: bytes) -> tuple[str, float]:
        if not self.members or not LETTER.search(text.decode()):
            return UNDETERMINED, 0.0
        x = features(text)
        family, sure = winner(x, list(self.members), self.families)
        lang, score = winner(x, self.members[family], self.languages)
        return lang, sure * score


def learn_languages(
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    families: dict[str, tuple[str, ...]] | None = None,
    sample_rows: int = SAMPLE_ROWS,
) -> LanguageModel:
    """Train on about ``sample_rows`` rows of each language; rows without a label or text are left out."""
    rows = labelled.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang")
    ).where("lang is not null and text is not null")
    sizes = rows.groupBy("lang").count()
    parts = 1_000_000
    chosen = (
        rows.join(F.broadcast(sizes), "lang")
        .where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)) < F.lit(parts * sample_rows) / F.col("count"))
        .select("lang", "text")
    )

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, texts in text_slices(batches):
            packed = [features(text).astype(np.float16).tobytes() for text in texts]
            yield pa.RecordBatch.from_arrays([langs, pa.array(packed, pa.binary())], ["lang", "x"])

    found = chosen.mapInArrow(describe, "lang string, x binary").toArrow().sort_by([("lang", "ascending"), ("x", "ascending")])
    x = np.frombuffer(b"".join(found["x"].to_pylist()), np.float16).reshape(-1, FEATURES).astype(np.float32)
    return LanguageModel(x, np.array(found["lang"].to_pylist(), object), FAMILIES if families is None else families)


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id``, the predicted language and a score from 0 to 1, for every row."""

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            langs, scores = zip(*map(model.predict, texts), strict=True)
            columns = [ids, pa.array(langs, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    return id_and_text(docs, id_column, text_column).mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def keep_identified(
    docs: DataFrame, model: LanguageModel, text_column: str = "text", least_score: float = LEAST_SCORE
) -> DataFrame:
    """The rows of ``docs`` whose text is in a language that the model knows, with all their columns.

    Texts without letters go, and so do those that the model gives a score below ``least_score``. A model of a
    single language has nothing to compare it with and keeps every text with letters. One that has learned
    no language cannot judge any row, which is an error unless ``docs`` is empty. Rows are filtered where they
    are, whatever their ids.
    """
    if not model.members and not docs.isEmpty():
        raise ValueError("the language model has learned nothing: no row had both a text and a language label")
    names = docs.columns
    at = names.index(text_column)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered.cache_clear()
        release_memory()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                texts = part.column(at).cast(pa.large_string()).to_pylist()
                found = [model.predict((text or "").encode()) for text in texts]
                known = [lang != UNDETERMINED and score >= least_score for lang, score in found]
                yield part.filter(pa.array(known, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
