"""CSV exports read in parts, also where quoted fields hold line breaks.

Spark's CSV reader can share a file among tasks if every line is a record. One pass over the lines tells whether that is
so. If not, a line's place matters: it may start inside a quoted field. Then every part of a file is first reduced to what
it does to that state, the few results are chained, and the tasks cut their parts into records. A record that runs over
the end of a part is put together afterwards.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from custvalue.config import stable

_FORMAT = {"quote": '"', "escape": '"'}
_LEAST_PARTS = "spark.sql.files.minPartitionNum"

# Possessive throughout, so that long fields need no stack.
_QUOTED = r'(?:[^"]++|"")*+'
_FIELDS = rf'(?:(?:"{_QUOTED}"[^,]*+|(?!")[^,]*+),)*+'
#: A line that starts a record, or a field, and ends inside a quoted field.
_OPENS = rf'\A{_FIELDS}"{_QUOTED}\z'
#: A line that starts inside a quoted field and ends inside one, the same or another.
_STAYS_OPEN = rf'\A{_QUOTED}(?:\z|"[^,]*+,{_FIELDS}"{_QUOTED}\z)'
#: A carriage return before the end, where the reader by lines would cut.
_CUT = r"\r(?!\z)"
#: Nothing but white space, which the reader by lines would skip.
_BLANK = r"\A(?!\r?\z)[\x00-\x20]+\z"

_PART = "file string, start bigint"
#: What a part does: whether it ends inside a quoted field if it starts outside or inside one, and whether a record ends in it.
_EFFECT = f"{_PART}, opens boolean, stays_open boolean, closes boolean"
#: ``begun`` is the part in which the record starts, if it is not all in one part.
_PIECE = f"{_PART}, begun bigint, first boolean, record string"

#: For each file the starts of its parts with quotes, and for each of them the part whose last record is still open after it.
Chain = dict[str, tuple[list[int], list[int | None]]]


def read_csv_text(spark: SparkSession, path: str, encoding: str, columns: list[str] | None = None) -> DataFrame:
    """The fields of a CSV file, or of a folder of them, as text; without ``columns`` they are named by the header.

    Every file has a header. Records end in a line feed, with or without a carriage return before it. Line breaks in
    quoted fields are kept as they are. The encoding must write ASCII characters as single bytes. Files without any line
    feed, whose records end in carriage returns, cannot be shared among tasks and are read whole.
    """
    whole_files = spark.read.options(header=True, encoding=encoding, multiLine=True, **_FORMAT)
    if columns is None:
        *others, last = whole_files.csv(path).columns
        columns = [*others, last.removesuffix("\r")]
    schema = StructType([StructField(name, StringType()) for name in columns])
    lines = _lines(spark, path, encoding)
    unlike_records = _if_any('"', _OPENS) | _if_any("\r", _CUT) | F.col("line").rlike(_BLANK)
    if not lines.agg(F.bool_or(unlike_records)).first()[0]:
        return spark.read.options(header=True, encoding=encoding, **_FORMAT).schema(schema).csv(path)
    if lines.groupBy("file").count().where("count > 1").isEmpty():
        return whole_files.schema(schema).csv(path)
    options = {**_FORMAT, "multiLine": "true", "lineSep": "\n", "maxCharsPerColumn": "-1"}
    fields = F.from_csv("record", ", ".join(f"`{name.replace('`', '``')}` string" for name in columns), options)
    return _records(spark, lines).select(F.inline(F.array(fields)))


def _lines(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    text = spark.read.option("lineSep", "\n").text(path)
    return text.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.decode(F.col("value").cast("binary"), encoding).alias("line"),
    )


def _if_any(character: str, pattern: str) -> Column:
    """Whether a line matches; the pattern is only tried on lines with the character."""
    return F.col("line").contains(character) & F.col("line").rlike(pattern)


@contextmanager
def _same_parts(spark: SparkSession) -> Iterator[None]:
    """Files are cut alike in all passes, also when executors come or go between them."""
    before = spark.conf.get(_LEAST_PARTS, None)
    spark.conf.set(_LEAST_PARTS, before or spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_LEAST_PARTS)


def _records(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """The records of all files but their headers, each as one text."""
    opens, stays_open = _if_any('"', _OPENS).alias("opens"), F.col("line").rlike(_STAYS_OPEN).alias("stays_open")
    states = lines.select("file", "start", opens, stays_open, "line")
    with _same_parts(spark):
        quoted = states.where(F.col("line").contains('"')).drop("line")
        chain = _chained(quoted.mapInArrow(_effects, _EFFECT).collect())
        pieces = stable(states.mapInArrow(_cutter(chain), _PIECE))
    whole = pieces.where("begun is null and not first").select("record")
    ordered = F.array_sort(F.collect_list(F.struct("start", "record")))
    begun = pieces.where("begun is not null").groupBy("file", "begun")
    joined = begun.agg(ordered.alias("parts"), F.bool_or("first").alias("first")).where("not first")
    text = F.array_join("parts.record", "\n")
    return whole.unionByName(joined.select(F.regexp_replace(text, r"\r\z", "").alias("record")))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(columns, schema, strict=True)], schema=schema)


def _effects(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each part of a file, from its lines with quotes."""
    flags = [(name, pa.bool_()) for name in ("opens", "stays_open", "closes")]
    schema = pa.schema([("file", pa.string()), ("start", pa.int64()), *flags])

    def effects() -> Iterator[tuple]:
        for part, lines in groupby(_rows(batches), key=itemgetter(0, 1)):
            from_outside, from_inside, closes = False, True, False
            for _, _, opens, stays_open in lines:
                from_outside = stays_open if from_outside else opens
                from_inside = stays_open if from_inside else opens
                closes |= not from_inside
            yield *part, from_outside, from_inside, closes

    return _batches(effects(), schema)


def _chained(effects: list[tuple]) -> Chain:
    chain: Chain = {}
    for file, start, opens, stays_open, closes in sorted(effects):
        starts, begun = chain.setdefault(file, ([], []))
        before = begun[-1] if begun else None
        if before is None:
            after = start if opens else None
        elif stays_open:
            after = start if closes else before
        else:
            after = None
        starts.append(start)
        begun.append(after)
    return chain


def _cutter(chain: Chain) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = pa.schema(
        [("file", pa.string()), ("start", pa.int64()), ("begun", pa.int64()), ("first", pa.bool_()), ("record", pa.string())]
    )

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for (file, start), lines in groupby(_rows(batches), key=itemgetter(0, 1)):
            starts, begun = chain.get(file, ([], []))
            at = bisect_left(starts, start)
            begun_before = begun[at - 1] if at else None
            inside, first, held = begun_before is not None, start == 0, []
            for _, _, opens, stays_open, line in lines:
                held.append(line)
                inside = stays_open if inside else opens
                if inside:
                    continue
                record = "\n".join(held)
                held = []
                if begun_before is not None:
                    yield file, start, begun_before, False, record
                    begun_before = None
                elif record not in ("", "\r"):
                    yield file, start, None, first, record.removesuffix("\r")
                    first = False
            if held:
                yield file, start, start if begun_before is None else begun_before, first, "\n".join(held)

    return lambda batches: _batches(pieces(batches), schema)
