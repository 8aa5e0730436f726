"""Web archives (WARC 1.1): write pages, and read archives back even where they are damaged.

Writing: every page becomes a record of its own, compressed by itself, so that a reader
can start at any record. Of pages with equal payloads only the first is stored; the others
are revisit records that refer to it. Which payloads repeat is found from digests, so no
page travels for it.

Reading: each record is checked against its length, its compression's checksum and its
payload's digest. After a failed check the reader looks for the next place where a valid
record begins, a compressed member or a version line, and goes on from there. The bytes in
between are logged as a gap, with the first check that failed.

Archives are written and read by Spark's own sources, so they can lie on any file system
that Spark reaches, and a lost task leaves no partial file. A task holds one archive at a
time while writing; while reading, as many as Spark puts into one input partition.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmetrics.session import materialize

ARCHIVE_BYTES = 32 << 20
# Payloads below this size are stored each time.
LEAST_REVISIT_BYTES = 100
LINE, BLANK = b"\r\n", b"\r\n\r\n"
# Ends every compressed archive: a member without content. Spark's text writer ends each
# row, here an archive, with a fixed separator, which has to be valid in the format.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:x-page:"

_START = re.compile(rb"\x1f\x8b\x08|WARC/\d+\.\d+\r\n")
_VERSION = re.compile(rb"WARC/\d+\.\d+\r\n")
_CHUNK = 1 << 14


class Record(NamedTuple):
    headers: dict[str, str]
    payload: bytes
    payload_bytes: int
    payload_digest: str


class Damaged(ValueError):
    """A record failed a check; ``end`` is where the next one begins, if that is certain."""

    def __init__(self, reason: str, end: int | None = None):
        super().__init__(reason)
        self.end = end


def record_bytes(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record with its payload, or a revisit record that refers to another page's."""
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{ID_PREFIX}{page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if url is not None:
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<{ID_PREFIX}{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d" % len(payload) + BLANK
    block += payload if refers_to is None else b""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items()), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + BLANK + block + BLANK


def write_archives(pages: DataFrame, path: str, compressed: bool = True, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a record for every row of ``pages`` into archives of about ``archive_bytes`` below ``path``.

    Reads ``page_id`` (not null), ``url`` and ``html`` only. The payload is the text in
    UTF-8; a null text is an empty one, and a null address is left out. White space and
    control characters of an address are percent-encoded. Of equal payloads of 100 bytes or
    more, the one with the smallest ``page_id`` is stored; rows that repeat this id are each
    stored too. An empty table gives no archive.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    stored = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", payload.alias("payload"))
    stored = stored.withColumn("digest", F.sha2("payload", 256))
    sharing = stored.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).groupBy("digest")
    firsts = sharing.agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    # Written first, so that its size is known and pages need no shuffle to meet a small table.
    linked = stored.join(materialize(firsts, "repeated_payloads"), "digest", "left")
    rows = linked.select("page_id", "url", "payload", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))
    date, closing = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ"), EMPTY_MEMBER if compressed else BLANK

    def archive(parts: list[bytes]) -> pa.RecordBatch:
        content = b"".join(parts)
        return pa.record_batch([pa.array([content if compressed else content.removesuffix(BLANK)], pa.binary())], names=["content"])

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for row in zip(*batch.columns):
                one = record_bytes(*(value.as_py() for value in row), date)
                parts.append(gzip.compress(one, 6, mtime=0) if compressed else one)
                size += len(parts[-1])
                if size >= archive_bytes:
                    yield archive(parts)
                    parts, size = [], 0
        if parts:
            yield archive(parts)

    writer = rows.mapInArrow(archives, "content binary").select(F.col("content").cast("string")).write
    writer.option("lineSep", closing.decode("latin-1")).option("encoding", "ISO-8859-1").option("maxRecordsPerFile", 1).text(path)


def _same_digest(stated: str, payload: bytes) -> bool:
    """Whether a digest like ``sha1:BASE32`` or ``sha256:hex`` is the payload's; unknown kinds count as such."""
    kind, _, value = stated.partition(":")
    kind = kind.lower().replace("-", "")
    if kind not in ("md5", "sha1", "sha256", "sha512"):
        return True
    own = hashlib.new(kind, payload).digest()
    return value.lower() in (own.hex(), base64.b32encode(own).decode().lower(), base64.b32encode(own).decode().lower().rstrip("="))


def _http_length(head: bytes) -> int:
    found = re.search(rb"(?im)^content-length:\s*(\d+)", head)
    return int(found[1]) if found else 0


def plain_record(data: bytes, at: int) -> tuple[Record, int]:
    """The uncompressed record at a version line and the place after it."""
    if not _VERSION.match(data, at):
        raise Damaged("no version line")
    top = data.find(BLANK, at)
    if top < 0:
        raise Damaged("headers do not end")
    named = (line.partition(b":") for line in data[at:top].split(LINE)[1:])
    headers = {name.decode("utf-8", "replace").strip().lower(): value.decode("utf-8", "replace").strip() for name, _, value in named}
    length = headers.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        raise Damaged("no valid length")
    start = top + len(BLANK)
    end = start + int(length)
    if data[end : end + len(BLANK)] != BLANK:
        raise Damaged("content does not end where its length says")
    payload, next_at = data[start:end], end + len(BLANK)
    http = headers.get("content-type", "").lower().startswith("application/http")
    head, _, body = payload.partition(BLANK) if http else (b"", b"", payload)
    stated = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") == "revisit":
        return Record(headers, b"", _http_length(head), stated.partition(":")[2]), next_at
    if not _same_digest(stated, body) or not _same_digest(headers.get("warc-block-digest", ""), payload):
        raise Damaged("content differs from its digest", next_at)
    return Record(headers, body, len(body), hashlib.sha256(body).hexdigest()), next_at


def records_at(data: bytes, at: int) -> tuple[list[Record], int]:
    """The records of the compressed member at a place, or the plain record there, and the place after."""
    if data[at : at + 2] != EMPTY_MEMBER[:2]:
        record, end = plain_record(data, at)
        return [record], end
    member, parts, end = zlib.decompressobj(wbits=31), [], at
    try:
        while not member.eof and end < len(data):
            parts.append(member.decompress(data[end : end + _CHUNK]))
            end += _CHUNK
    except zlib.error:
        raise Damaged("compressed data is invalid") from None
    if not member.eof:
        raise Damaged("compressed data breaks off")
    end, content = min(end, len(data)) - len(member.unused_data), b"".join(parts)
    found, inside = [], 0
    try:
        while inside < len(content):
            record, inside = plain_record(content, inside)
            found.append(record)
    except Damaged as error:
        raise Damaged(str(error), end) from None
    return found, end


def salvage(data: bytes) -> Iterator[tuple[int, int, Record | str]]:
    """Everything in an archive: (start, end, record), or (start, end, reason) for bytes without a valid record."""
    at, bad, reason = 0, None, ""
    while at < len(data):
        try:
            found, end = records_at(data, at)
        except Damaged as error:
            if bad is None:
                bad, reason = at, str(error)
            following = _START.search(data, at + 1) if error.end is None else None
            at = error.end or (following.start() if following else len(data))
            continue
        if bad is not None:
            yield bad, at, reason
            bad = None
        yield from ((at, end, record) for record in found)
        at = end
    if bad is not None:
        yield bad, len(data), reason


_FOUND = pa.schema([
    ("archive", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("error", pa.string()), ("record_type", pa.string()), ("record_id", pa.string()),
    ("refers_to", pa.string()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
])
_FOUND_DDL = ", ".join(f"`{f.name}` {'bigint' if f.type == pa.int64() else f.type}" for f in _FOUND)


def _contents(payloads: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(archive: str, data: bytes) -> Iterator[tuple]:
        for start, end, found in salvage(data):
            if isinstance(found, str):
                yield archive, start, end, found, *[None] * 7
            else:
                named = [found.headers.get(name) for name in ("warc-type", "warc-record-id", "warc-refers-to", "warc-target-uri")]
                yield archive, start, end, None, *named, found.payload_bytes, found.payload_digest, found.payload if payloads else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                waiting, size = [], 0
                for row in rows(archive.as_py(), content.as_py()):
                    waiting.append(row)
                    size += 500 + len(row[-1] or b"")
                    if size >= ARCHIVE_BYTES // 4:
                        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*waiting), _FOUND)], schema=_FOUND)
                        waiting, size = [], 0
                if waiting:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*waiting), _FOUND)], schema=_FOUND)

    return read


def read_archives(spark: SparkSession, path: str, gaps_path: str, payloads: bool = True) -> DataFrame:
    """All valid records of the archives below ``path``; damaged stretches are logged at ``gaps_path``.

    Records come with ``archive``, ``start`` and ``end`` (bytes in the file),
    ``record_type``, ``record_id``, ``refers_to``, ``url``, ``payload_bytes``,
    ``payload_digest`` (SHA-256; as stated for revisits, which hold no payload) and, if
    asked for, the ``payload``. The log is a Parquet table of ``archive``, ``start``,
    ``end`` and ``error``, empty if nothing is damaged. An empty file has no records.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    found = materialize(files.mapInArrow(_contents(payloads), _FOUND_DDL), "archive_contents")
    found.where("error IS NOT NULL").select("archive", "start", "end", "error").write.mode("overwrite").parquet(gaps_path)
    records = found.where("error IS NULL").drop("error")
    return records if payloads else records.drop("payload")
