"""Web archives (WARC): pages are written as compressed records and read back in byte ranges.

Writing: pages with equal payloads are found by their digests. The one with the smallest id becomes a response
record, the others revisit records that refer to it and hold no payload. Every record is a gzip member of its own, so
readers can start at any of them. Tasks hand finished stretches of the archive to Spark's writer, which publishes the
files of successful tasks only. Each stretch ends with an empty member, which decompresses to nothing.

Reading: an archive is cut into byte ranges, whatever its records, and each task takes one range. It looks for the
magic bytes of a gzip member and tries every such place, until one really decompresses to the head of a record. From
there it follows the members one by one. A record belongs to the range in which it starts; its task reads on beyond the
range's end if needed. So every record is read once, and no task holds more than one record and a small buffer.

Tasks open archives through Arrow's file systems (local and shared folders, HDFS and common object stores).

Defined cases: a null payload counts as empty; a null url is left out, line breaks in one are percent-encoded; null
and repeated ids are written as they are; a member that is damaged or cut off fails the job; empty tables give an
archive without records. A record stored uncompressed inside another one could be taken for a record if a range starts
between them.
"""

from __future__ import annotations

import datetime as dt
import gzip
import re
import zlib
from collections.abc import Iterable, Iterator
from hashlib import sha256
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custvalue.config import stable
from custvalue.llm.exact_dedup import exact_duplicates

#: Smaller payloads are always written out.
LEAST_SHARED_BYTES = 100
STRETCH_BYTES = 4_000_000
RANGE_BYTES = 16_000_000
CHUNK_BYTES = 64_000
#: Enough of a member to recognise a record by its first bytes.
HEAD_BYTES = 4_096

MAGIC = b"\x1f\x8b\x08"
END = b"\r\n\r\n"
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
IDENTICAL = "http://netpreservefacts.org/warc/1.1/revisit/identical-payload-digest"

RECORD = (
    "record_id string, page_id long, target_uri string, record_type string, refers_to long, payload_digest string, "
    "payload_bytes long, payload binary"
)


def write_archive(
    pages: DataFrame,
    path: str,
    written_at: dt.datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> None:
    """Write a record for every page to a new archive folder at ``path``."""
    date = (written_at or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        F.col(url_column).cast("string").alias("url"),
        F.coalesce(F.col(payload_column).cast("string"), F.lit("")).alias("payload"),
    )
    shared = rows.where(F.octet_length("payload") >= LEAST_SHARED_BYTES)
    digests = shared.select("page_id", F.sha2("payload", 256).alias("digest"))
    # Stored, so that the planner knows its size: if it is small, the pages stay where they are.
    again = stable(
        exact_duplicates(digests, "page_id", "digest")
        .where(~F.col("kept"))
        .select(F.col("doc_id").alias("again_id"), "text_sha256", F.col("keep_id").alias("refers_to"))
        .distinct()
    )
    same = rows["page_id"].eqNullSafe(again["again_id"]) & (
        F.sha2(F.sha2(rows["payload"], 256), 256) == again["text_sha256"]
    )

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch, size = [], 0
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                stretch.append(gzip.compress(record(date, *(value.as_py() for value in row)), 6, mtime=0))
                size += len(stretch[-1])
                if size >= STRETCH_BYTES:
                    yield pa.record_batch({"stretch": pa.array([b"".join(stretch)], pa.binary())})
                    stretch, size = [], 0
        if stretch:
            yield pa.record_batch({"stretch": pa.array([b"".join(stretch)], pa.binary())})

    stretches = (
        rows.join(again, same, "left")
        .select("page_id", "url", "payload", "refers_to")
        .mapInArrow(write, "stretch binary")
    )
    separator = EMPTY_MEMBER.decode("latin-1")
    stretches.select(F.col("stretch").cast("string")).write.option("lineSep", separator).option(
        "encoding", "ISO-8859-1"
    ).text(path)


def record(date: str, page_id: int | None, url: str | None, payload: str, refers_to: int | None) -> bytes:
    """One uncompressed record: a response with its payload, or a revisit of another page without."""
    body, revisit = payload.encode(), refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}".encode() + END
    block = http if revisit else http + body
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{sha256(body).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if revisit:
        fields |= {"WARC-Profile": IDENTICAL, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "\r\n".join(["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())])
    return head.encode() + END + block + END


def read_archive(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every record below ``path``: see ``RECORD``. A revisit has the size and digest of the full payload, but no payload."""
    files = spark.read.format("binaryFile").load(path).select("path", "length")
    ranges = files.where("length > 0").select(
        "path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes))).alias("start")
    )

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORD.split(", ")]
        kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True)
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        rows, size = [], 0
        for part in batches:
            for uri, start in zip(*(column.to_pylist() for column in part.columns), strict=True):
                with open_archive(uri) as file:
                    for data in records(file, start, start + range_bytes):
                        rows.append(parsed(data))
                        size += len(data)
                        if size >= STRETCH_BYTES:
                            yield batch(rows)
                            rows, size = [], 0
        if rows:
            yield batch(rows)

    # One task for each range, like the splits of any other large file.
    return ranges.repartition(max(ranges.count(), 1)).mapInArrow(read, RECORD)


def open_archive(uri: str) -> BinaryIO:
    system, path = fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", uri))
    return system.open_input_file(path)


def records(file: BinaryIO, start: int, end: int) -> Iterator[bytes]:
    """The records whose members start from ``start`` to before ``end``."""
    at = first_record(file, start, end)
    while at is not None:
        file.seek(at)
        held = file.read(CHUNK_BYTES)
        while at < end and held.startswith(MAGIC):
            data, held, length = member(file, held, at)
            at += length
            if data:
                yield data
            if len(held) < len(MAGIC):
                held += file.read(CHUNK_BYTES)
        at = first_record(file, at, end) if held else None


def first_record(file: BinaryIO, start: int, end: int) -> int | None:
    """The first place in the range where a member that holds a record starts."""
    while start < end:
        file.seek(start)
        window = file.read(CHUNK_BYTES + HEAD_BYTES)
        found = window.find(MAGIC)
        while 0 <= found < min(CHUNK_BYTES, end - start):
            if is_record(window[found : found + HEAD_BYTES]):
                return start + found
            found = window.find(MAGIC, found + 1)
        if len(window) <= CHUNK_BYTES:
            return None
        start += CHUNK_BYTES
    return None


def is_record(head: bytes) -> bool:
    try:
        return zlib.decompressobj(31).decompress(head, 5) == b"WARC/"
    except zlib.error:
        return False


def member(file: BinaryIO, held: bytes, at: int) -> tuple[bytes, bytes, int]:
    """Decompress the member that ``held`` starts with: its data, what was read beyond it, and its length."""
    unpacking, parts, length = zlib.decompressobj(31), [], 0
    while True:
        parts.append(unpacking.decompress(held))
        length += len(held) - len(unpacking.unused_data)
        if unpacking.eof:
            return b"".join(parts), unpacking.unused_data, length
        held = file.read(CHUNK_BYTES)
        if not held:
            raise ValueError(f"the archive ends within the record at byte {at}")


def parsed(data: bytes) -> tuple:
    """The columns of ``RECORD`` for one uncompressed record, also of archives that others have written."""
    head, _, rest = data.partition(END)
    fields = headers(head)
    block = rest[: int(fields["content-length"])]
    http, payload = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(END)
        http = headers(http_head)
    record_id, refers_to = fields["warc-record-id"], fields.get("warc-refers-to", "")
    common = record_id, page_number(record_id), fields.get("warc-target-uri"), fields["warc-type"], page_number(refers_to)
    if fields["warc-type"] == "revisit":
        size = http.get("content-length", "")
        digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
        return *common, digest or None, int(size) if size.isdigit() else None, None
    return *common, sha256(payload).hexdigest(), len(payload), payload


def headers(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def page_number(record_id: str) -> int | None:
    found = re.fullmatch("<urn:page:(-?[0-9]+)>", record_id)
    return int(found[1]) if found else None
