"""Running daily sales totals per store from a stream of sales lines.

There is no watermark: a line dated months back still updates its day, and
the state (one row per store and day) is bounded by stores x days. Each
trigger emits the updated totals, logged idempotently per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmetrics.schemas import SALES
from shelfmetrics.streaming import changelog

TOTALS = T.StructType([
    T.StructField("store_key", T.LongType()),
    T.StructField("trans_dt", T.DateType()),
    T.StructField("lines", T.LongType()),
    T.StructField("units", T.DecimalType(38, 2)),
    T.StructField("revenue", T.DecimalType(38, 2)),
])
KEYS = ["store_key", "trans_dt"]


def sales_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SALES).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def running_totals(lines: DataFrame) -> DataFrame:
    return (
        lines.where(F.col("store_key").isNotNull() & F.col("trans_dt").isNotNull())
        .groupBy(*KEYS)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("sales_qty").cast("decimal(38,2)").alias("units"),
            F.sum("sales_amt").cast("decimal(38,2)").alias("revenue"),
        )
    )


def run(
    spark: SparkSession,
    folder: str,
    output: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every file available now, resuming from ``checkpoint``."""
    totals = running_totals(sales_stream(spark, folder, pattern, max_files_per_trigger))
    query = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: changelog.write_batch(df, batch_id, output, KEYS))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_totals(spark: SparkSession, output: str) -> DataFrame:
    return changelog.latest(spark, output, TOTALS, KEYS)
