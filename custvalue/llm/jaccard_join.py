"""Near duplicates: documents whose sets of word n-grams have a Jaccard similarity above a bound.

Texts with equal sets form a class, and one document stands for it. Classes are then compared:

1. N-grams are ordered from rare to frequent, by counts over the whole corpus in a hashed table of fixed
   size. Two similar sets must share one of the few rarest n-grams of each, their prefixes.
2. Classes meet on these n-grams. In a short list every pair is tried against the length filter, the
   positional filter (what can still be shared after this n-gram) and the suffix filter (the sets' counts
   in hashed partitions differ by no more than similar sets can).
3. Long lists come from large groups of near copies, whose pairs would grow with the square of the group.
   Their members are dealt into tiles, and each tile is compared within itself and with a few hubs, which
   all tiles of the list share. That joins nearly all copies. Only members still apart from the largest part
   of their list then meet all others, again tile by tile.
4. Sets are fetched for the remaining candidates alone. Each task compares its sets exactly and returns
   only as many links as connect the similar ones.
5. Linked classes are merged step by step; every document gets the smallest id that links lead to.

No pair above the bound is lost, whatever the size of a group. Intermediate tables are written to the
shared checkpoint folder.

Defined cases: a null text, or one without words, has no n-grams and is linked with nothing; a text
shorter than an n-gram is one as a whole; rows that repeat an id count as one document, linked through
each of its texts; null ids get a null component; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custvalue.config import stable
from custvalue.llm.texts import id_and_text, release_memory, remembered, text_slices

#: Counters of the frequency table, and the parts in which tasks add them up.
COUNTERS = 1 << 22
COUNTER_PARTS = 64
#: Hashed partitions whose sizes the suffix filter compares.
PARTITIONS = 64
#: Lists up to this length are joined pair by pair, longer ones tile by tile.
SHORT_LIST = 16
TILE_SETS = 128
#: Members of a long list, on average, that all of its tiles are compared with.
HUBS = 32
#: Memory for the digests of words that a Python worker remembers, and what each takes besides its text.
REMEMBERED_BYTES = 40_000_000
BYTES_PER_WORD = 130

MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Digests of words, computed once; forgotten when they take too much memory."""

    size = 0

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        self.size += len(word) + BYTES_PER_WORD
        return value

    def clear(self) -> None:
        super().clear()
        self.size = 0


WORDS = WordHashes()


def shingles(text: bytes, n: int) -> np.ndarray:
    """Sorted distinct 64-bit digests of the text's n-grams of words, A-Z in lower case."""
    found = text.lower().split()
    words = np.fromiter(map(WORDS.__getitem__, found), np.uint64, len(found))
    count, length = max(len(words) - n + 1, min(len(words), 1)), min(n, len(words))
    mixed = np.full(count, length, np.uint64)
    for at in range(length):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * MIX + words[at : at + count]
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Slices of texts; word digests are remembered within a task only, to leave memory to other operators."""
    remembered.cache_clear()
    for ids, texts in text_slices(batches):
        if WORDS.size > REMEMBERED_BYTES:
            WORDS.clear()
        yield ids, texts
    WORDS.clear()
    release_memory()


def ngram_frequencies(texts: DataFrame, n: int) -> np.ndarray:
    """How often n-grams of each hash value occur in all texts: ``COUNTERS`` numbers whatever the input."""
    size = COUNTERS // COUNTER_PARTS

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One task never sees an n-gram more often than 32 bits can count.
        total = np.zeros(COUNTERS, np.uint32)
        for _, found in _slices(batches):
            for text in found:
                np.add.at(total, (shingles(text, n) % COUNTERS).astype(np.intp), np.uint32(1))
        parts = [zlib.compress(total[k * size : (k + 1) * size].tobytes(), 1) for k in range(COUNTER_PARTS)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(COUNTER_PARTS), pa.int32()), pa.array(parts, pa.binary())], ["part", "counts"]
        )

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(size, np.uint64)
        for counts in table["counts"]:
            total += np.frombuffer(zlib.decompress(counts.as_buffer()), np.uint32)
        return pa.table({"part": table["part"][:1], "counts": pa.array([zlib.compress(total.tobytes(), 1)], pa.binary())})

    schema = "part int, counts binary"
    found = np.zeros(COUNTERS, np.uint64)
    for part, counts in texts.mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect():
        found[part * size : (part + 1) * size] = np.frombuffer(zlib.decompress(counts), np.uint64)
    # Half the memory in every worker; n-grams that are more frequent still count as equally frequent.
    return np.minimum(found, np.iinfo(np.uint32).max).astype(np.uint32)


def _describe(texts: DataFrame, frequencies: Broadcast[np.ndarray], n: int, percent: int) -> DataFrame:
    """Per document: the size of its set, a digest of it, its rarest n-grams and its partition counts."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found in _slices(batches):
            sets = [shingles(text, n) for text in found]
            rarest = []
            for values in sets:
                order = np.argsort(frequencies.value[values % COUNTERS], kind="stable")
                rarest.append(values[order[: len(values) - -(-percent * len(values) // 100) + 1]].view(np.int64))
            counts = [np.bincount((s >> np.uint64(40)).astype(np.int64) % PARTITIONS, minlength=PARTITIONS) for s in sets]
            columns = [
                ids,
                pa.array(map(len, sets), pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array(rarest, pa.list_(pa.int64())),
                pa.array(counts, pa.list_(pa.int32())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "rarest", "counts"])

    schema = "doc_id long, n_shingles long, set_key binary, rarest array<long>, counts array<int>"
    return texts.mapInArrow(describe, schema)


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links, for every row."""
    texts = id_and_text(docs, id_column, text_column)
    frequencies = docs.sparkSession.sparkContext.broadcast(ngram_frequencies(texts, shingle_words))
    described = stable(_describe(texts, frequencies, shingle_words, percent))
    frequencies.unpersist()
    classes = stable(
        described.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min(F.struct("doc_id", "n_shingles", "rarest", "counts")).alias("first"))
        .select("set_key", "first.*")
    )
    pairs, crowds = map(stable, _candidates(classes, percent))
    sets = stable(_sets(texts, pairs.select("id").union(crowds.select("id")), shingle_words))
    links = stable(_links(pairs.unionByName(_hub_tasks(crowds)), sets, percent))
    same_id = described.where("n_shingles > 0 and doc_id is not null").join(
        classes.select("set_key", F.col("doc_id").alias("first_id")), "set_key"
    )
    members = stable(same_id.select("doc_id", "first_id").distinct())
    repeated = members.groupBy("doc_id").agg(F.min("first_id").alias("b"), F.max("first_id").alias("a")).where("a > b")
    merged = components(links.unionByName(repeated.select("a", "b")))
    late = stable(_links(_apart_tasks(crowds, merged), sets, percent))
    if not late.isEmpty():
        merged = components(late.unionByName(merged.toDF("a", "b")))
    return (
        described.select("doc_id", "n_shingles", "set_key")
        .join(classes.select("set_key", F.col("doc_id").alias("first_id")), "set_key", "left")
        .join(merged.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id")).alias("component_id"),
        )
    )


def _candidates(classes: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs to compare, as tasks of (block, tile, other_tile) and id, and the members (block, id) of long lists."""
    postings = classes.select(
        F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), F.posexplode("rarest").alias("at", "ngram")
    )
    lengths = postings.groupBy("ngram").agg(F.count(F.lit(1)).alias("length"), F.min("id").alias("block"))
    shared = stable(postings.join(lengths.where("length > 1"), "ngram"))

    short = shared.where(F.col("length") <= SHORT_LIST).select("ngram", "id", "size", "at")
    a, b = short.alias("a"), short.alias("b")
    both = F.col("a.size") + F.col("b.size")
    left = F.least(F.col("a.size") - F.col("a.at"), F.col("b.size") - F.col("b.at"))
    pairs = (
        a.join(
            b,
            (F.col("a.ngram") == F.col("b.ngram"))
            & (F.col("a.id") < F.col("b.id"))
            & (100 * F.least("a.size", "b.size") >= percent * F.greatest("a.size", "b.size"))
            & ((100 + percent) * left >= percent * both),
        )
        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), both.alias("both"))
        .distinct()
    )
    counts = classes.select("doc_id", "counts")
    differ = F.aggregate(F.zip_with("counts_a", "counts_b", lambda x, y: F.abs(x - y)), F.lit(0), lambda s, x: s + x)
    close = (
        pairs.join(counts.toDF("a", "counts_a"), "a")
        .join(counts.toDF("b", "counts_b"), "b")
        .where((100 + percent) * differ <= (100 - percent) * F.col("both"))
        .select("a", "b")
    )
    none = F.lit(0).alias("tile"), F.lit(0).alias("other_tile")
    by_pair = close.select(F.col("a").alias("block"), F.explode(F.array("a", "b")).alias("id"), *none).distinct()

    crowds = shared.where(F.col("length") > SHORT_LIST).select("block", "id").distinct()
    return by_pair, crowds


def _hub_tasks(crowds: DataFrame) -> DataFrame:
    """One task for every tile of a long list: its own members and the list's hubs."""
    tiles = crowds.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / TILE_SETS).cast("int").alias("tiles"))
    hub = F.pmod(F.xxhash64("id", F.lit("hub")), F.col("tiles") * TILE_SETS) < HUBS
    own = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    met = F.when(hub, F.sequence(F.lit(0), F.col("tiles") - 1)).otherwise(F.array(own))
    return crowds.join(tiles, "block").select(
        (-F.col("block") - 1).alias("block"), "id", F.explode(met).alias("tile"), F.lit(0).alias("other_tile")
    )


def _apart_tasks(crowds: DataFrame, merged: DataFrame) -> DataFrame:
    """Tasks in which every member outside the largest part of its long list meets all other members."""
    parts = stable(
        crowds.join(merged.toDF("id", "part"), "id", "left").select("block", "id", F.coalesce("part", "id").alias("part"))
    )
    members = F.sum("count")
    lists = (
        parts.groupBy("block", "part")
        .count()
        .groupBy("block")
        .agg(
            F.max_by("part", "count").alias("largest"),
            F.ceil(members / TILE_SETS).cast("int").alias("tiles"),
            F.ceil((members - F.max("count")) / TILE_SETS).cast("int").alias("apart_tiles"),
        )
        .where("apart_tiles > 0")
    )
    known = parts.join(lists, "block")

    def own(tiles: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(tiles)).cast("int")

    def each(tiles: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(tiles) - 1))

    everyone = known.select("block", "id", own("tiles").alias("tile"), each("apart_tiles").alias("other_tile"))
    apart = known.where("part <> largest").select(
        "block", "id", each("tiles").alias("tile"), own("apart_tiles").alias("other_tile")
    )
    return everyone.unionByName(apart).distinct()


def _sets(texts: DataFrame, needed: DataFrame, n: int) -> DataFrame:
    """The n-grams of the texts with these ids."""

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found in _slices(batches):
            sets = [shingles(text, n).view(np.int64) for text in found]
            yield pa.RecordBatch.from_arrays([ids, pa.array(sets, pa.list_(pa.int64()))], ["id", "ngrams"])

    wanted = needed.distinct().toDF("doc_id")
    return texts.join(wanted, "doc_id", "left_semi").mapInArrow(build, "id long, ngrams array<long>")


def _links(tasks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b), b the smaller id, that connect all similar sets of every task."""
    return (
        tasks.join(sets, "id")
        .select("block", "tile", "other_tile", "id", "ngrams")
        .groupBy("block", "tile", "other_tile")
        .applyInArrow(_connect(percent), "a long, b long")
        .distinct()
    )


def _connect(percent: int) -> Callable[[pa.Table], pa.Table]:
    def connect(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        lists = table["ngrams"].combine_chunks()
        owner = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
        ngrams = lists.values.to_numpy()[lists.offsets[0].as_py() : lists.offsets[-1].as_py()]
        first = smallest_linked(ids, similar(owner, ngrams, len(ids), percent))
        return pa.table({"a": ids[first < ids], "b": first[first < ids]})

    return connect


def similar(owner: np.ndarray, ngrams: np.ndarray, count: int, percent: int) -> np.ndarray:
    """Which of ``count`` sets are similar, as a square matrix, from exact intersection sizes."""
    sizes = np.bincount(owner, minlength=count)
    order = np.argsort(ngrams, kind="stable")
    column = np.cumsum(np.r_[0, np.diff(ngrams[order]) != 0]) if len(order) else order
    twice = np.bincount(column)[column] > 1
    column, row = np.unique(column[twice], return_inverse=True)[1], owner[order][twice]
    shared = np.zeros((count, count), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, 4096):
        low, high = np.searchsorted(column, [start, start + 4096])
        part = np.zeros((count, 4096), np.float32)
        part[row[low:high], column[low:high] - start] = 1
        shared += part @ part.T
    return (100 + percent) * shared.astype(np.int64) >= percent * (sizes[:, None] + sizes[None, :])


def smallest_linked(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """For every set the smallest id that links lead to."""
    first = ids.copy()
    while True:
        reached = np.where(linked | np.eye(len(ids), dtype=bool), first[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (reached == first).all():
            return first
        first = reached


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links (a, b) lead to, for all linked nodes.

    In each step every node joins its smallest neighbour if that is smaller, and links between joined
    nodes disappear; at least half of the nodes that still have links go each time.
    """
    found = None
    links = stable(links.select("a", "b").where("a <> b"))
    while not links.isEmpty():
        ways = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = stable(ways.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("b")))
        over = parent.toDF("b", "top")
        parent = stable(parent.join(over, "b").select("a", F.col("top").alias("b")))
        if found is None:
            found = parent.toDF("node", "component")
        else:
            moved = parent.toDF("component", "top")
            found = stable(
                found.join(moved, "component", "left").select("node", F.coalesce("top", "component").alias("component"))
            )
        links = stable(
            links.join(parent.toDF("a", "new_a"), "a")
            .join(parent.toDF("b", "new_b"), "b")
            .where("new_a <> new_b")
            .select(F.greatest("new_a", "new_b").alias("a"), F.least("new_a", "new_b").alias("b"))
            .distinct()
        )
    return links.toDF("node", "component") if found is None else found


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The rows of ``docs`` that come first in their component, with all their columns."""
    dropped = (
        near_duplicates(docs, shingle_words, percent, id_column, text_column)
        .where("component_id < doc_id")
        .select(F.col("doc_id").alias("dropped_id"))
    )
    return docs.join(dropped, docs[id_column] == dropped["dropped_id"], "left_anti")
