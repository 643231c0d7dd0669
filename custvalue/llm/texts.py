"""Reading texts inside Arrow tasks, a few hundred rows at a time."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_AT_ONCE = 512

Kept = TypeVar("Kept")


@lru_cache(maxsize=1)
def remembered(build: Callable[..., Kept], *arguments: str) -> Kept:
    """What ``build`` makes, kept in a Python worker for the operator's next tasks.

    Workers outlive an operator, so what it keeps goes when another one asks for its own memory here, or needs the
    room and calls ``remembered.cache_clear``.
    """
    return build(*arguments)


def release_memory() -> None:
    """Hand freed memory back to the system, which a Python worker would otherwise keep while other operators run."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # GNU's C library alone has it
    if trim:
        trim(0)


def id_and_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The two columns that text operators read; other columns, whatever their names, stay behind."""
    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")
    )


def text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Yield ids and UTF-8 texts in short slices, so that Python objects never cover a whole batch.

    A null text counts as empty.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            texts = part.column(1).cast(pa.large_string()).cast(pa.large_binary())
            yield part.column(0), [text or b"" for text in texts.to_pylist()]
