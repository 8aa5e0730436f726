"""Refresh the published outputs when a batch becomes complete.

The landing listing is consumed as a stream of file arrivals. Per batch
date, state keeps the earliest arrival of each of the five tables; the batch
completes at the first instant all five are present. Completions are logged
idempotently per micro-batch. A completed batch is published unless a later
batch date had already completed by then, so an older batch never replaces
a newer one. Each newly published batch starts the weekly job, whose outputs
become one version (see :mod:`shelfmetrics.plans.versions`). The list of
versions is the ledger: after a stop at any step the micro-batch runs again,
and batches that have their version are not published twice.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfmetrics.functions.files import parse_path
from shelfmetrics.plans import versions
from shelfmetrics.plans.weekly_job import UnfitSnapshot, read_batch
from shelfmetrics.schemas import LANDING, SNAPSHOT_TABLES
from shelfmetrics.streaming import changelog

COMPLETIONS = T.StructType([
    T.StructField("batch_dt", T.DateType()),
    T.StructField("completed_at", T.TimestampType()),
    T.StructField("manifest", T.MapType(T.StringType(), T.StringType())),
])
STATE = T.StructType([
    T.StructField("tables", T.ArrayType(T.StringType())),
    T.StructField("arrived_us", T.ArrayType(T.LongType())),
    T.StructField("urls", T.ArrayType(T.StringType())),
    T.StructField("done", T.BooleanType()),
])


def arrivals(listing: DataFrame) -> DataFrame:
    """Listing rows that make a table of a batch date arrive."""
    p = listing.select("length", "modification_time", parse_path(F.col("path")).alias("p"))
    return p.where(F.col("p.file_name").isNotNull() & (F.col("length") > 0)).select(
        F.col("p.batch_dt").alias("batch_dt"),
        F.col("p.table_name").alias("table_name"),
        F.col("p.url").alias("url"),
        F.unix_micros("modification_time").alias("arrived_us"),
    )


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    first: dict[str, tuple[int, str]] = {}
    done = False
    if state.exists:
        tables, times, urls, done = state.get
        first = {t: (int(a), u) for t, a, u in zip(tables, times, urls)}
    if done:
        return
    for pdf in batches:
        for t, a, u in zip(pdf["table_name"], pdf["arrived_us"], pdf["url"]):
            seen = first.get(t)
            if seen is None or (int(a), u) < seen:
                first[t] = (int(a), u)
    complete = all(t in first for t in SNAPSHOT_TABLES)
    names = sorted(first)
    state.update((names, [first[t][0] for t in names], [first[t][1] for t in names], complete))
    if complete:
        completed_us = max(first[t][0] for t in SNAPSHOT_TABLES)
        yield pd.DataFrame({
            "batch_dt": [key[0]],
            "completed_at": [pd.Timestamp(completed_us, unit="us", tz="UTC")],
            "manifest": [{t: first[t][1] for t in SNAPSHOT_TABLES}],
        })


def completions(listing_stream: DataFrame) -> DataFrame:
    return arrivals(listing_stream).groupBy("batch_dt").applyInPandasWithState(
        _update, COMPLETIONS, STATE, "append", GroupStateTimeout.NoTimeout
    )


def published_batches(done: DataFrame) -> DataFrame:
    """Completed batches with ``published``: no later date completed at or before them.

    One row per completed batch date, so the ordered window over them is small.
    """
    later = Window.orderBy("batch_dt").rowsBetween(1, Window.unboundedFollowing)
    first_later = F.min("completed_at").over(later)
    return done.select(
        "batch_dt",
        "completed_at",
        "manifest",
        (first_later.isNull() | (first_later > F.col("completed_at"))).alias("published"),
    )


def run(
    spark: SparkSession,
    folder: str,
    output: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    on_publish: Callable[[str, dict], None] | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Consume listing files available now; log completions, start jobs for new publications."""
    reader = spark.readStream.schema(LANDING).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = completions(reader.parquet(folder))

    def sink(df: DataFrame, batch_id: int) -> None:
        changelog.write_batch(df, batch_id, output, ["batch_dt"])
        if on_publish is None:
            return
        every = changelog.latest(spark, output, COMPLETIONS, ["batch_dt"])
        fresh = published_batches(every).where(F.col("published")).join(df.select("batch_dt"), "batch_dt", "left_semi")
        for row in fresh.orderBy("batch_dt").collect():
            on_publish(str(row["batch_dt"]), dict(row["manifest"]))

    query = (
        stream.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def weekly_job_trigger(spark: SparkSession, root: str) -> Callable[[str, dict], None]:
    """A publication callback that publishes a batch's four outputs below ``root``, exactly once.

    A batch that the weekly job refuses is logged and leaves readers where they are; it
    does not hold up later ones. Any other failure stops the stream, which tries again
    when it is next started.
    """
    def trigger(batch_dt: str, manifest: dict) -> None:
        try:
            versions.publish_batch(spark, root, batch_dt, read_batch(spark, manifest))
        except UnfitSnapshot as refusal:
            logging.getLogger(__name__).error("batch %s is not published: %s", batch_dt, refusal)

    return trigger


def refresh_history(spark: SparkSession, output: str) -> DataFrame:
    every = changelog.latest(spark, output, COMPLETIONS, ["batch_dt"])
    return published_batches(every).select("batch_dt", "completed_at", "published")
