"""Token ids as Arrow files of equal-length sequences with masks.

The ids of all documents, in ascending order of document id, form one stream
that is cut into rows of ``length`` ids. Each file holds record batches with two
fixed-size-list columns, so row ``i`` of a batch lies at a fixed distance from
its start and is read from a memory map without a copy:

``ids``   the token ids, 16 bits wide where the vocabulary allows it
``mask``  true for ids, false for the padding after a file's last id

The schema's metadata lists the file's documents and their numbers of tokens.

Files are written by Spark's own writer, which commits them whole and on any
file system that Spark reaches; a lost or repeated task leaves no partial file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmetrics.llm.tokenizing import encoder
from shelfmetrics.session import materialize

ROWS_PER_BATCH = 1024
# Arrow files end with these bytes. Spark's text writer ends each row with the
# line separator, so the closing bytes are left to it: one row is one file.
_CLOSING = b"ARROW1"


def _arrow_file(ids: np.ndarray, documents: np.ndarray, counts: np.ndarray, length: int) -> bytes:
    rows = -(-len(ids) // length)
    padded = np.zeros(rows * length, ids.dtype)
    padded[: len(ids)] = ids
    mask = np.arange(rows * length) < len(ids)
    kind = pa.from_numpy_dtype(ids.dtype)
    schema = pa.schema(
        [("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))],
        {"document_ids": documents.astype("<i8").tobytes(), "token_counts": counts.astype("<i8").tobytes()},
    )
    out = pa.BufferOutputStream()
    with pa.ipc.new_file(out, schema) as writer:
        for at in range(0, rows, ROWS_PER_BATCH):
            part = slice(at * length, min(rows, at + ROWS_PER_BATCH) * length)
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(x[part]), length) for x in (padded, mask)]
            writer.write_batch(pa.record_batch(columns, schema=schema))
    return out.getvalue().to_pybytes()


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int, length: int = 1024) -> None:
    """Encode every text, end it with ``end_id`` and write the ids below ``path``.

    Reads ``doc_id`` (unique, not null) and ``text`` only. A null or empty text
    gives the end id alone. One file is written for each range of document ids;
    an empty table gives no file.
    """

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(tokenizer_path)
        kind = np.uint16 if tokenizer.vocabulary_size <= 1 << 16 and end_id < 1 << 16 else np.uint32
        ids, documents, counts = [], [], []
        for batch in batches:
            documents.append(batch["doc_id"].to_numpy(zero_copy_only=False))
            for text in batch["text"]:
                own = np.frombuffer(tokenizer.encode(text.as_py() or ""), "<u4").astype(kind)
                ids += own, np.array([end_id], kind)
                counts.append(len(own) + 1)
        if counts:
            content = _arrow_file(np.concatenate(ids), np.concatenate(documents), np.array(counts), length)
            yield pa.record_batch([pa.array([content.removesuffix(_CLOSING)], pa.binary())], names=["content"])

    ranges = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange(ranges, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(files, "content binary").select(F.col("content").cast("string")).write.option("lineSep", _CLOSING.decode()).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document's tokens as the files hold them.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit integers).
    """
    return _with_starts(_in_files(spark, path, _ids_column), "ids")


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """As :func:`read_token_files`, with ``ids_crc32`` in place of the ids."""
    return _with_starts(_in_files(spark, path, _crc_column), "ids_crc32")


def _ids_column(ids: list[bytes]) -> pa.RecordBatch:
    return pa.array(ids, pa.binary())


def _crc_column(ids: list[bytes]) -> pa.RecordBatch:
    return pa.array([zlib.crc32(x) for x in ids], pa.int64())


def _in_files(spark: SparkSession, path: str, column) -> DataFrame:
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (c for batch in batches for c in batch["content"]):
            with pa.ipc.open_file(pa.BufferReader(content.as_buffer())) as reader:
                ids = np.concatenate([reader.get_batch(i)["ids"].flatten().to_numpy() for i in range(reader.num_record_batches)])
                doc_ids, counts = (np.frombuffer(reader.schema.metadata[k], "<i8") for k in (b"document_ids", b"token_counts"))
            ends = np.cumsum(counts)
            for at in range(0, len(counts), 1000):
                part = slice(at, at + 1000)
                own = [ids[a:b].astype("<u4").tobytes() for a, b in zip(ends[part] - counts[part], ends[part], strict=True)]
                columns = np.full(len(own), doc_ids[0]), doc_ids[part], ends[part] - counts[part], counts[part]
                yield pa.record_batch([*map(pa.array, columns), column(own)], names=["first_id", "doc_id", "start", "n_tokens", "value"])

    kind = "binary" if column is _ids_column else "bigint"
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(documents, f"first_id bigint, doc_id bigint, start bigint, n_tokens bigint, value {kind}")


def _with_starts(found: DataFrame, name: str) -> DataFrame:
    """Add the tokens of all earlier files, which are in order of their first document."""
    found = materialize(found, "token_documents")
    files = found.groupBy("first_id").agg(F.sum("n_tokens").alias("total"))  # one row for each file
    before = F.sum("total").over(Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1))
    offsets = files.select("first_id", F.coalesce(before, F.lit(0)).alias("before"))
    return found.join(offsets, "first_id").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", F.col("value").alias(name))
