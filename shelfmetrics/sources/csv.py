"""Typed CSV snapshots: the exchange format of the daily export.

Files carry a header row and are read with their declared schema. Values
survive a round trip exactly: quotes are doubled, outer spaces are kept,
line breaks stay inside quoted values, and an empty string (written ``""``)
stays apart from NULL (written as an empty field).

Spark writes a table as a folder of part files, one per task, so both the
export and the read are parallel; each part is parsed as a whole so quoted
line breaks never split a record.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmetrics.sources import fs

# An unquoted empty field means NULL; the reader is given a marker that never
# occurs in the data as its NULL token so that a quoted "" stays an empty string.
_READ_NULL_MARKER = "\u0001"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "compression": "none",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": _READ_NULL_MARKER,
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


def write_csv(
    df: DataFrame,
    path: str,
    single: bool = False,
    max_records_per_file: int | None = None,
    max_bytes: int | None = None,
) -> None:
    """Write ``df`` as uncompressed CSV with header, replacing ``path``.

    ``single`` funnels the rows into one part file, as a one-file export
    requires; leave it off for large tables so every task writes its share.
    ``max_bytes`` caps the size of any one written file: Spark can bound
    records per file but not bytes, so sizes are checked after writing.
    """
    out = df.coalesce(1) if single else df
    writer = out.write.mode("overwrite").options(**WRITE_OPTIONS)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.csv(path)
    if max_bytes is not None:
        spark = df.sparkSession
        too_big = [(p, n) for p, n, _ in fs.list_files(spark, path) if n > max_bytes]
        if too_big:
            raise ValueError(f"CSV files over {max_bytes} bytes: {too_big[:5]}")


def line_bytes(df: DataFrame) -> Column:
    """How many bytes each row of ``df`` takes in a CSV file, line end included."""
    return F.octet_length(F.to_csv(F.struct(*df.columns), WRITE_OPTIONS)).cast("bigint") + 1


def header_bytes(df: DataFrame) -> int:
    return len(",".join(df.columns).encode()) + 1


def _numbered_files(room: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace each row's size, the last column, by the number of the task's file that it goes to.

    Rows fill a file in order for as long as their running total stays within ``room``.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, used = 0, 0
        for batch in batches:
            ends = np.cumsum(batch.columns[-1].to_numpy())
            files, at, before = np.zeros(len(ends), np.int32), 0, 0
            while at < len(ends):
                to = int(np.searchsorted(ends, before + room - used, "right"))
                files[at:to] = file
                if to < len(ends):
                    file, used, before = file + 1, 0, int(ends[to - 1]) if to else 0
                else:
                    used += int(ends[-1]) - before
                at = to
            yield pa.record_batch([*batch.columns[:-1], pa.array(files)], names=[*batch.schema.names[:-1], FILE_COLUMN])

    return number


FILE_COLUMN = "_file"
# Files that one task may have open at once; with more, Spark sorts that task's remaining rows.
OPEN_WRITERS_CONF, OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters", 100


def write_csv_files(df: DataFrame, path: str, max_bytes: int) -> None:
    """Write ``df`` as a folder of CSV files, each with a header and none above ``max_bytes``.

    Every task fills one file after the other with whole rows, so rows are neither
    shuffled nor held back. The caller makes sure that each row fits a file. Writers
    stay open side by side, since Spark would otherwise first sort all rows by file.
    """
    spark, staging = df.sparkSession, f"{path}.parts"
    schema = T.StructType([*df.schema.fields, T.StructField(FILE_COLUMN, T.IntegerType())])
    numbered = df.select("*", line_bytes(df).alias(FILE_COLUMN)).mapInArrow(_numbered_files(max_bytes - header_bytes(df)), schema)
    before = spark.conf.get(OPEN_WRITERS_CONF)
    spark.conf.set(OPEN_WRITERS_CONF, str(OPEN_WRITERS))
    try:
        numbered.write.options(**WRITE_OPTIONS).partitionBy(FILE_COLUMN).csv(staging)
    finally:
        spark.conf.set(OPEN_WRITERS_CONF, before)
    fs.mkdirs(spark, path)
    parts = sorted(p for p, _, _ in fs.list_files(spark, staging) if p.endswith(".csv"))
    for i, part in enumerate(parts):
        fs.rename(spark, part, f"{path}/part-{i:06d}.csv")
    fs.remove(spark, staging)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV snapshot with its declared schema.

    The header must name the declared columns in order (case aside), and every
    value must parse as its column's type; otherwise the read fails.
    """
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV snapshot with every declared column as a string.

    Used by validation, which needs the raw text of values that may not parse.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    return spark.read.schema(text).options(**READ_OPTIONS).csv(path)
