"""Sparse document-term matrix of a corpus, in shards, with one dictionary for all of them.

1. Each task counts the words of a bounded amount of text into a shard in compressed sparse rows. Words are numbered
   within the shard, in the order of their hashes.
2. The words of all shards meet in buckets, which are ranges of hashes. Each bucket numbers its distinct words; the
   sizes of the buckets before it make these numbers global.
3. Every shard gets the global numbers of its own words back, and of no others, and takes them over.

The dictionary is never in one place: a task needs one bucket or the words of one shard. What is shuffled are lists of
words for each shard and bucket. A frequent word occurs once for each shard, so it is no hot key.

Words are runs without ASCII white space, in their own case. Defined cases: a null text counts as empty and is a row
without terms; a text larger than a shard is a shard of its own; an empty table gives no shards.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custvalue.config import stable
from custvalue.llm.texts import text_slices

SHARD_BYTES = 8_000_000
#: Words of all shards together that one bucket of the dictionary holds.
BUCKET_WORDS = 500_000


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def term_matrix(
    docs: DataFrame, keep: Sequence[str], text_column: str = "text", shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """One row per shard of the matrix.

    ``rows`` holds the columns ``keep`` of the shard's documents, ``ends`` where each document's entries end in
    ``terms`` (global numbers of its distinct words) and ``counts``; ``row_sums`` and ``row_terms`` are the
    words and the distinct words of each document.
    """
    texts = docs.select(F.struct(*keep).alias("row"), F.col(text_column).cast("string").alias("text"))
    row_type = T.StructType([T.StructField(f.name, f.dataType) for f in texts.schema["row"].dataType])
    shards = stable(_counted(texts, row_type, shard_bytes), large_rows=True)
    numbers = _global_numbers(shards.select("shard", "words")).withColumnRenamed("shard", "of_shard")
    schema = (
        T.StructType()
        .add("rows", T.ArrayType(row_type))
        .add("ends", T.ArrayType(T.IntegerType()))
        .add("terms", T.ArrayType(T.LongType()))
        .add("counts", T.ArrayType(T.IntegerType()))
        .add("row_sums", T.ArrayType(T.LongType()))
        .add("row_terms", T.ArrayType(T.LongType()))
    )
    return shards.drop("words").groupBy("shard").cogroup(numbers.groupBy("of_shard")).applyInArrow(_renumbered, schema)


def _global_numbers(shards: DataFrame) -> DataFrame:
    """For each shard and bucket the global numbers of the shard's words there, in the shard's order."""
    usual = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = shards.agg(F.sum(F.size("words").cast("long"))).first()[0] or 0
    buckets = max(usual, math.ceil(found / BUCKET_WORDS))

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, words in zip(batch["shard"].to_pylist(), batch["words"], strict=True):
                bucket = (hashes(words.values.cast(pa.binary()).to_pylist()) * buckets) >> 32
                starts = np.flatnonzero(np.diff(bucket, prepend=-1))
                lists = pa.ListArray.from_arrays(np.r_[starts, len(bucket)].astype(np.int32), words.values)
                yield pa.record_batch(
                    {"bucket": pa.array(bucket[starts]), "shard": pa.array([shard] * len(starts), pa.int64()), "words": lists}
                )

    def number(table: pa.Table) -> pa.Table:
        lists = table["words"].combine_chunks()
        encoded = lists.flatten().dictionary_encode()
        numbers = pa.ListArray.from_arrays(pa.array(lists.offsets.to_numpy() - lists.offsets[0].as_py()), encoded.indices)
        distinct = pa.array([len(encoded.dictionary)] * len(table), pa.int64())
        return pa.table({"bucket": table["bucket"], "shard": table["shard"], "numbers": numbers, "distinct": distinct})

    dealt = shards.mapInArrow(deal, "bucket long, shard long, words array<string>")
    # Stored, because another run could number a bucket's words in another order.
    numbered = stable(
        dealt.groupBy("bucket").applyInArrow(number, "bucket long, shard long, numbers array<int>, distinct long")
    )
    sizes = numbered.groupBy("bucket").agg(F.first("distinct").alias("size"))
    # One row per bucket: ordering them in one task is cheap.
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = stable(sizes.select("bucket", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("first_number")))
    return numbered.join(starts, "bucket").select("shard", "bucket", "first_number", "numbers")


def hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words))


def _counted(texts: DataFrame, row_type: T.StructType, shard_bytes: int) -> DataFrame:
    """Shards whose terms are places in the shard's own list of ``words``, which is in the order of hashes."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 33
        numbers, rows, terms, counts, size = Numbers(), [], [], [], 0
        for kept, found in text_slices(batches):
            start = 0
            for at, text in enumerate(found):
                words = text.split()
                ids = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
                own, times = np.unique(ids, return_counts=True)
                terms.append(own)
                counts.append(times.astype(np.int32))
                size += len(text)
                if size >= shard_bytes:
                    yield _shard(shard, [*rows, kept.slice(start, at + 1 - start)], terms, counts, numbers)
                    numbers, rows, terms, counts, size = Numbers(), [], [], [], 0
                    shard, start = shard + 1, at + 1
            rows.append(kept.slice(start))
        if terms:
            yield _shard(shard, rows, terms, counts, numbers)

    schema = (
        T.StructType()
        .add("shard", T.LongType())
        .add("rows", T.ArrayType(row_type))
        .add("ends", T.ArrayType(T.IntegerType()))
        .add("terms", T.ArrayType(T.IntegerType()))
        .add("counts", T.ArrayType(T.IntegerType()))
        .add("words", T.ArrayType(T.StringType()))
    )
    return texts.mapInArrow(count, schema)


def _one(values: pa.Array) -> pa.Array:
    """A column of a single row that holds all ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _shard(shard: int, rows: list, terms: list, counts: list, numbers: Numbers) -> pa.RecordBatch:
    ends = np.cumsum([len(own) for own in terms], dtype=np.int32)
    order = np.argsort(hashes(list(numbers)), kind="stable")
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    columns = {
        "shard": pa.array([shard], pa.int64()),
        "rows": _one(pa.concat_arrays(rows)),
        "ends": _one(pa.array(ends)),
        "terms": _one(pa.array(place[np.concatenate(terms)])),
        "counts": _one(pa.array(np.concatenate(counts))),
        "words": _one(pa.array(list(numbers), pa.binary()).cast(pa.string()).take(pa.array(order))),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _renumbered(shard: pa.Table, numbers: pa.Table) -> pa.Table:
    """The shard with global terms, and the sums of its rows."""
    shard = shard.combine_chunks()
    ends, local, counts = (
        shard[name].combine_chunks().flatten().to_numpy() for name in ("ends", "terms", "counts")
    )
    buckets = numbers.sort_by("bucket").combine_chunks()
    lists = buckets["numbers"].combine_chunks() if len(buckets) else pa.array([], pa.list_(pa.int32()))
    firsts = np.repeat(buckets["first_number"].to_numpy(), lists.value_lengths().to_numpy())
    terms = firsts + lists.flatten().to_numpy()
    so_far = np.r_[0, np.cumsum(counts, dtype=np.int64)][ends]
    return pa.table(
        {
            "rows": shard["rows"],
            "ends": shard["ends"],
            "terms": _one(pa.array(terms[local])),
            "counts": shard["counts"],
            "row_sums": _one(pa.array(np.diff(so_far, prepend=0))),
            "row_terms": _one(pa.array(np.diff(ends.astype(np.int64), prepend=0))),
        }
    )
