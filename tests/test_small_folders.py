"""Tables of many small partitions are written by all tasks, and a large partition by several."""

import os
import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from shelfmetrics.sources.parquet import packed, read_partitioned, write_partitioned


def folders_by_task(path):
    """The folders that each task wrote to; a file's name starts with its task's number."""
    out = defaultdict(set)
    for folder, _, files in os.walk(path):
        for name in files:
            if name.startswith("part-"):
                out[name.split("-")[1]].add(os.path.basename(folder))
    return out


def test_small_folders_use_all_tasks(spark):
    path = f"{tempfile.mkdtemp(prefix='shelfmetrics-folders-')}/t"
    name = F.when(F.col("id") % 401 == 0, F.lit(None)).otherwise(F.concat(F.lit("item "), F.col("id") % 401))
    df = spark.range(1203).select("id", name.alias("name"))
    write_partitioned(df, path, "name", small_folders=True)
    back = read_partitioned(spark, path, df.schema, "name")
    assert back.count() == 1203 and back.exceptAll(df).count() == 0
    written = folders_by_task(path)
    assert len(written) == spark.sparkContext.defaultParallelism
    assert max(map(len, written.values())) <= 1.2 * min(map(len, written.values()))


def test_a_large_folder_is_split(spark):
    key = F.when(F.col("id") < 90_000, 0).otherwise(F.col("id") % 50)
    df = spark.range(100_000).select("id", key.alias("key"))
    sizes = packed(df, "key", folder_rows=100).groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("n"), F.count_if(F.col("key") == 0).alias("hot")).collect()
    assert sum(r["n"] for r in sizes) == 100_000
    assert sum(r["hot"] > 0 for r in sizes) >= spark.sparkContext.defaultParallelism - 2
    assert max(r["n"] for r in sizes) < 1.1 * 100_000 / spark.sparkContext.defaultParallelism


def test_an_empty_table_is_written(spark):
    path = f"{tempfile.mkdtemp(prefix='shelfmetrics-folders-')}/t"
    df = spark.range(0).select("id", F.lit("x").alias("name"))
    write_partitioned(df, path, "name", small_folders=True)
    assert read_partitioned(spark, path, df.schema, "name").count() == 0
