"""An idempotent change-log sink for streaming aggregates.

Each micro-batch's updated rows are written to their own folder named by the
batch id, replacing any earlier attempt of the same batch, so a restarted
query that replays a batch writes the same files again and nothing twice.
The current table is the latest version of each key across the log.

A long-running stream would leave ever more folders to read. So every few
batches the log is compacted into a *base*: the current rows of every key. Below the
log's path lie

``batches/after=<k>/batch_id=<n>/``   rows updated by batch n, written since the base of batch k
``bases/<run>/``                      all keys' rows as of some batch
``marks/<k>``                         names the base that holds everything up to batch k

Readers take the base with the newest mark and the batches after it; the cost
follows the number of keys. A mark appears whole or not at all, and earlier
bases are kept, so neither a stop nor a reader in mid-read sees half a table.
Only batches before the running one are compacted: the stream has committed
them, so a replay never changes what a base holds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmetrics.sources import fs

COMPACT_AFTER = 20  # batches


def _base(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """The last batch that the newest base covers, and its folder; -1 and None before the first."""
    if not fs.exists(spark, f"{path}/marks"):
        return -1, None
    names = [file.rsplit("/", 1)[1] for file, _, _ in fs.list_files(spark, f"{path}/marks")]
    last = max((int(name) for name in names if name.isdigit()), default=-1)
    return last, None if last < 0 else f"{path}/bases/{fs.read_text(spark, f'{path}/marks/{last}')}"


def _newest_rows(spark: SparkSession, path: str, schema: T.StructType, keys: list[str], before: int | None = None) -> DataFrame:
    """The latest rows of every key with their ``batch_id``, optionally as they were before a batch."""
    through, base = _base(spark, path)
    log_schema = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    log = spark.createDataFrame([], log_schema)
    for folder in (base, f"{path}/batches/after={through}"):
        if folder and fs.exists(spark, folder):
            log = log.unionByName(spark.read.schema(log_schema).parquet(folder))
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    newest = log.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return log.join(newest, [*keys, "batch_id"], "left_semi")


def write_batch(df: DataFrame, batch_id: int, path: str, keys: list[str], compact_after: int = COMPACT_AFTER) -> None:
    """Log one micro-batch's rows; before that, compact the log if ``compact_after`` batches follow the last base."""
    spark = df.sparkSession
    through, _ = _base(spark, path)
    logged = [int(name.split("=")[1]) for name in fs.list_folders(spark, f"{path}/batches/after={through}") if "=" in name]
    if sum(n < batch_id for n in logged) >= compact_after:
        run, through = uuid.uuid4().hex[:12], batch_id - 1
        _newest_rows(spark, path, df.schema, keys, before=batch_id).write.parquet(f"{path}/bases/{run}")
        fs.mkdirs(spark, f"{path}/marks")
        fs.write_new(spark, f"{path}/marks/{through}", run)
    df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch_id").parquet(f"{path}/batches/after={through}")


def latest(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The rows of every key written by the newest batch that touched the key."""
    return _newest_rows(spark, path, schema, keys).drop("batch_id")
