"""Partitioned Parquet: the sink of every published table.

Partition values become folder names. Dates and numbers always make safe
names; strings may not: an empty string would come back as NULL, and names
of several hundred characters exceed the 255-byte limit of a path segment on
local disks and HDFS. A string partition column is therefore written as a
*token*: the value itself when it is non-empty and short, else a short
prefix with a digest of the whole value. Whenever the token differs from the
value, the exact value is kept in a data column ``_<column>_value``, and
:func:`read_partitioned` restores it. Ordinary values thus keep plain folder
names that prune directly (``prod_name=Gala Apples``).

The files do not hold the partition column, and a folder name does not tell its
type (``007`` may be text). Each file therefore states the column and its type in
the metadata of its first column, so a table can be read knowing only its path.

Writes rebalance on the partition column first, so each folder is written by
few tasks while adaptive execution still splits a hot value over several. That goes by
bytes, so hundreds of tiny folders end up in one task, which then spends its time on
opening files. Tables of that kind are packed by row counts instead (:func:`packed`).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmetrics.session import materialize

# Longest value, in UTF-8 bytes, kept as its own folder name. Escaping can
# triple a byte, so 80 bytes stay below a 255-byte path segment.
MAX_SAFE_BYTES = 80
PREFIX_CHARS = 24
# Keys under which a file's first column tells of the partition column.
PARTITION_COLUMN, PARTITION_TYPE = "partition_column", "partition_type"
# What every token ends in, as a LIKE pattern: "~" and 16 digits of the digest.
TOKEN_PATTERN = "%~" + "_" * 16
# Opening a file in a new folder takes a task about as long as writing this many rows.
FOLDER_ROWS = 10_000
# Rows, or their worth in folders, that one writer task is given at most.
TASK_ROWS = 5_000_000
LISTING_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def value_column(by: str) -> str:
    return f"_{by}_value"


def partition_token(value: Column) -> Column:
    """Folder value of a string partition column: the value or prefix~digest."""
    safe = (F.octet_length(value) <= MAX_SAFE_BYTES) & (value != F.lit(""))
    digest = F.substring(F.sha2(value, 256), 1, 16)
    return F.when(value.isNull(), F.lit(None).cast("string")).when(safe, value).otherwise(
        F.concat(F.substring(value, 1, PREFIX_CHARS), F.lit("~"), digest)
    )


def is_string(df: DataFrame, by: str) -> bool:
    return isinstance(df.schema[by].dataType, T.StringType)


def packed(df: DataFrame, by: str, folder_rows: int = FOLDER_ROWS, task_rows: int = TASK_ROWS) -> DataFrame:
    """``df`` dealt to writer tasks that have about equally much to do.

    All folders lie side by side on a line, each as long as its rows and the cost of opening it.
    The line is cut into equal pieces, one for each task: a task gets many small folders, and
    a folder longer than a piece goes to several tasks. ``df`` is read twice, so it should be
    cheap to compute.
    """
    folders = df.groupBy(F.col(by).alias("_folder")).agg((F.count(F.lit(1)) + folder_rows).alias("_length"))
    folders = materialize(folders, "folder_lengths")
    total = folders.agg(F.sum("_length")).first()[0]
    if total is None:
        return df
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-total // task_rows))
    # The window holds one row per folder, as does the file system's own listing.
    end = F.sum("_length").over(Window.orderBy("_folder").rowsBetween(Window.unboundedPreceding, 0))
    places = folders.select("_folder", "_length", (end - F.col("_length")).alias("_start"))
    within = F.pmod(F.xxhash64(*df.columns), F.col("_length") - folder_rows)
    task = F.floor((F.col("_start") + within) / F.lit(total / tasks)).cast("int")
    return df.join(places, F.col(by).eqNullSafe(F.col("_folder"))).repartitionById(tasks, task).select(*df.columns)


def write_partitioned(df: DataFrame, path: str, by: str, small_folders: bool = False) -> None:
    """Write ``df`` as Parquet partitioned by ``by``, replacing ``path`` whole.

    ``small_folders`` is for tables with few rows for each value of ``by``; see :func:`packed`.
    """
    first = next((c for c in df.columns if c != by), None)
    if first:
        df = df.withMetadata(first, {PARTITION_COLUMN: by, PARTITION_TYPE: df.schema[by].dataType.simpleString()})
    if is_string(df, by):
        token = partition_token(F.col(by))
        df = df.withColumn(value_column(by), F.when(token.eqNullSafe(F.col(by)), F.lit(None)).otherwise(F.col(by)))
        df = df.withColumn(by, token)
    dealt = packed(df, by) if small_folders else df.hint("rebalance", by)
    (
        dealt.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(by)
        .parquet(path)
    )


def stored_schema(schema: T.StructType, by: str) -> T.StructType:
    """Schema of the files on disk for a table with the given logical schema."""
    fields = [f for f in schema.fields if f.name != by]
    if isinstance(schema[by].dataType, T.StringType):
        fields.append(T.StructField(value_column(by), T.StringType()))
    fields.append(schema[by])
    return T.StructType(fields)


@contextmanager
def shared_listing(spark: SparkSession) -> Iterator[None]:
    """Have each task list many folders; Spark would start a task for every one, which takes far longer than listing it."""
    before = spark.conf.get(LISTING_CONF)
    spark.conf.set(LISTING_CONF, str(min(int(before), 2 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_CONF, before)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, by: str) -> DataFrame:
    """Read a table written by :func:`write_partitioned` with its logical schema.

    The declared schema keeps partition values typed as written (``007``
    stays a string); the original column order is restored.
    """
    with shared_listing(spark):
        stored = spark.read.schema(stored_schema(schema, by)).parquet(path)
    return exact_values(stored, schema, by)


def exact_values(df: DataFrame, schema: T.StructType, by: str) -> DataFrame:
    """Rows as stored with the partition column's exact values, in the columns of ``schema``."""
    if isinstance(schema[by].dataType, T.StringType):
        df = df.withColumn(by, F.coalesce(F.col(value_column(by)), F.col(by)))
    return df.select(*[f.name for f in schema.fields])
