"""URL rules looked up in a sorted array of 64-bit digests.

A rule is a host and the start of a path, such as ``example.com/en/``. It fits its host and all
subdomains, for urls whose path starts with the rule's; the longest rule that fits decides. The digests of
all rules lie sorted in one file and the rules themselves in another; Spark hands both to every executor,
where they are memory-mapped, so that the workers of a machine share one copy. For every url each pair of
parent domain and path start that rules could have is hashed, all pairs of a batch are found by one
binary search, and a hit counts only if the stored rule is the same string.

Defined cases: a null url, or one without ``://``, has an empty host and path and gets the default; of
two rules of equal length the one with the longer host decides; repeated urls are judged alike; an empty
table gives an empty result.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTS = ("keys", "ends", "texts", "blocked", "lengths")


def share_rules(spark: SparkSession, rules: Mapping[str, str]) -> str:
    """Write the rules (text to ``allow`` or ``block``) as sorted arrays for all executors; return their name."""
    texts = [rule.encode() for rule in rules]
    if wrong := [rule for rule in texts if b"/" not in rule]:
        raise ValueError(f"a rule needs a host and a path: {wrong[0].decode()}")
    if wrong := set(rules.values()) - {"allow", "block"}:
        raise ValueError(f"a rule allows or blocks: {wrong.pop()}")
    keys = np.array([xxhash.xxh64_intdigest(text) for text in texts], np.uint64)
    order = np.argsort(keys, kind="stable")
    arrays = {
        "keys": keys[order],
        "ends": np.cumsum([0, *(len(texts[i]) for i in order)]),
        "texts": np.frombuffer(b"".join(texts[i] for i in order), np.uint8),
        "blocked": np.array([verdict == "block" for verdict in rules.values()], bool)[order],
        "lengths": np.unique([len(text) - text.index(b"/") for text in texts]),
    }
    name = f"url-rules-{uuid.uuid4().hex}"
    folder = tempfile.mkdtemp(prefix="url-rules-")
    for part in PARTS:
        np.save(os.path.join(folder, f"{name}-{part}.npy"), arrays[part])
        spark.sparkContext.addFile(os.path.join(folder, f"{name}-{part}.npy"))
    return name


@lru_cache(maxsize=4)
def _mapped(name: str) -> dict[str, np.ndarray]:
    """The shared arrays; empty ones cannot be mapped and are read."""
    paths = {part: SparkFiles.get(f"{name}-{part}.npy") for part in PARTS}
    return {part: np.load(path, mmap_mode="r" if os.path.getsize(path) > 128 else None) for part, path in paths.items()}


def split_url(url: bytes) -> tuple[bytes, bytes]:
    """Host in lower case and path; both empty without ``://``."""
    _, found, rest = url.partition(b"://")
    if not found:
        return b"", b""
    rest = rest.partition(b"#")[0].partition(b"?")[0]
    host, slash, path = rest.partition(b"/")
    return host.lower(), slash + path


def candidates(host: bytes, path: bytes, lengths: list[int]) -> list[bytes]:
    """Every rule that could fit, longest first and of equals the one with the longer host."""
    domains = [host]
    while b"." in domains[-1]:
        domains.append(domains[-1].partition(b".")[2])
    found = [(domain, path[:length]) for domain in domains for length in lengths if length <= len(path)]
    found.sort(key=lambda rule: (-len(rule[0]) - len(rule[1]), -len(rule[0])))
    return [domain + start for domain, start in found]


def judge_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    default: str = "allow",
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """``page_id``, host, path, the rule that decides (null if none fits) and the verdict, for every row."""
    name = share_rules(pages.sparkSession, rules)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _mapped(name)
        lengths = index["lengths"].tolist()
        for batch in batches:
            urls = [split_url((url or "").encode()) for url in batch.column(1).to_pylist()]
            options = [candidates(host, path, lengths) for host, path in urls]
            owner = np.repeat(np.arange(len(urls)), [len(found) for found in options])
            flat = [rule for found in options for rule in found]
            rows = _find(index, flat)
            hits = np.flatnonzero(rows >= 0)[::-1]
            best = np.full(len(urls), -1)
            best[owner[hits]] = hits  # the first candidate of a url is written last
            chosen = [flat[at].decode() if at >= 0 else None for at in best.tolist()]
            verdicts = [
                default if at < 0 else ("allow", "block")[int(index["blocked"][rows[at]])] for at in best.tolist()
            ]
            columns = [[host.decode() for host, _ in urls], [path.decode() for _, path in urls], chosen, verdicts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(column, pa.string()) for column in columns)],
                ["page_id", "host", "path", "rule", "verdict"],
            )

    return pages.select(F.col(id_column).cast("long"), F.col(url_column).cast("string")).mapInArrow(
        judge, "page_id long, host string, path string, rule string, verdict string"
    )


def _find(index: dict[str, np.ndarray], texts: list[bytes]) -> np.ndarray:
    """Row of each text in the rules, or -1; equal digests are told apart by the stored strings."""
    keys = np.array([xxhash.xxh64_intdigest(text) for text in texts], np.uint64)
    rows = np.full(len(texts), -1)
    first = np.searchsorted(index["keys"], keys, side="left")
    after = np.searchsorted(index["keys"], keys, side="right")
    for at in np.flatnonzero(first < after).tolist():
        for row in range(first[at], after[at]):
            if index["texts"][index["ends"][row] : index["ends"][row + 1]].tobytes() == texts[at]:
                rows[at] = row
    return rows
