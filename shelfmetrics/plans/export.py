"""Daily snapshot export: five dated CSV files for the landing area.

Facts are cut off at the run date and dimensions exported whole. Each table
is written in parallel under a hidden in-progress name and renamed to
``<name>_<yyyy-MM-dd>.csv`` only when complete, so an arrival check never
sees a half-written snapshot. A snapshot already exported for the same date
is replaced: it is moved aside under a hidden name first, and stays there for
whoever looks after the landing area.

Receivers that take files of limited size get :func:`export_size_capped`: one
file for each table that fits, several for others.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmetrics.operators.snapshots import inventory_as_of, sales_as_of
from shelfmetrics.schemas import SNAPSHOT_SCHEMAS, SNAPSHOT_TABLES
from shelfmetrics.session import together
from shelfmetrics.sources import fs
from shelfmetrics.sources.csv import header_bytes, line_bytes, write_csv, write_csv_files

# Rows per CSV part file, about 256 MB of sales lines. A part file is parsed by
# one task (quoted line breaks make it unsplittable), so bounded parts keep the
# reload parallel.
MAX_RECORDS_PER_FILE = 2_500_000

EXPORT_RESULT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("as_of_dt", T.DateType()),
])


def snapshot_rows(tables: dict[str, DataFrame], as_of: dt.date, whole: bool = False) -> dict[str, DataFrame]:
    """The rows each snapshot file holds, in declared column order; ``whole`` leaves the facts uncut."""
    out = {}
    for name in SNAPSHOT_TABLES:
        df = tables[name]
        if whole:
            pass
        elif name == "sales":
            df = sales_as_of(df, as_of)
        elif name == "inventory":
            df = inventory_as_of(df, as_of)
        out[name] = df.select(*[F.col(f.name).cast(f.dataType) for f in SNAPSHOT_SCHEMAS[name].fields])
    return out


def row_counts(frames: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several DataFrames in one job.

    Counting reads no column but those the cut-offs need, so it costs far
    less than the CSV writes themselves.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n") for name, df in frames.items()]
    return {r["name"]: int(r["n"]) for r in reduce(DataFrame.unionByName, parts).collect()}


def publish_file(spark: SparkSession, df: DataFrame, root: str, file_name: str, rows: int | None = None) -> int:
    """Write ``df`` as ``root/file_name``, visible only once complete; returns rows written."""
    token = uuid.uuid4().hex[:12]
    staging = f"{root}/.{file_name}.inprogress-{token}"
    if rows is None:
        rows = row_counts({"rows": df})["rows"]
    write_csv(df, staging, max_records_per_file=MAX_RECORDS_PER_FILE)
    _show(spark, staging, root, file_name, token)
    return int(rows)


def _show(spark: SparkSession, complete: str, root: str, file_name: str, token: str) -> None:
    """Give a complete file or folder its final name, after moving an older one aside."""
    final = f"{root}/{file_name}"
    if fs.exists(spark, final):
        fs.rename(spark, final, f"{root}/.{file_name}.replaced-{token}")
    fs.rename(spark, complete, final)


def export_snapshot(spark: SparkSession, tables: dict[str, DataFrame], root: str, as_of: str | dt.date, whole: bool = False) -> DataFrame:
    """Export the five tables as dated CSV snapshots below ``root``.

    Facts are cut off at the run date unless the ``whole`` tables are asked for.
    Returns one row per file: short table name, file name, rows written and
    the run date.
    """
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    fs.mkdirs(spark, root)
    frames = snapshot_rows(tables, as_of, whole)
    counts = row_counts(frames)
    names = {name: f"{name}_{as_of.isoformat()}.csv" for name in frames}
    written = together(spark, *[partial(publish_file, spark, df, root, names[name], counts[name]) for name, df in frames.items()])
    rows = [(name, names[name], n, as_of) for name, n in zip(frames, written)]
    return spark.createDataFrame(rows, EXPORT_RESULT)


def csv_sizes(frames: dict[str, DataFrame]) -> dict[str, tuple[int, int, int]]:
    """Rows, bytes of all rows and bytes of the longest row that each table has as CSV, in one job."""
    parts = []
    for name, df in frames.items():
        sizes = df.select(line_bytes(df).alias("b")).agg(F.count("b"), F.coalesce(F.sum("b"), F.lit(0)), F.coalesce(F.max("b"), F.lit(0)))
        parts.append(sizes.toDF("rows", "total", "longest").select(F.lit(name).alias("name"), "*"))
    return {name: (rows, total, longest) for name, rows, total, longest in reduce(DataFrame.unionByName, parts).collect()}


def export_size_capped(spark: SparkSession, tables: dict[str, DataFrame], root: str, as_of: str | dt.date, max_bytes: int) -> DataFrame:
    """Export the five tables as dated CSV files of at most ``max_bytes`` each, below ``root``.

    A table that fits, header included, becomes one file ``<name>_<date>.csv``; a
    longer one becomes a folder of this name whose files each have the header. If
    a single row exceeds the limit, nothing is exported. Returns one row per
    table: its rows, its files and the size of the largest.
    """
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    frames = snapshot_rows(tables, as_of)
    sizes = csv_sizes(frames)
    for name, df in frames.items():
        if header_bytes(df) + sizes[name][2] > max_bytes:
            raise ValueError(f"{name} has a row of {sizes[name][2]} bytes, which no file of {max_bytes} bytes can hold")
    fs.mkdirs(spark, root)
    rows = []
    for name, df in frames.items():
        count, total, _ = sizes[name]
        file_name, token = f"{name}_{as_of.isoformat()}.csv", uuid.uuid4().hex[:12]
        staging = f"{root}/.{file_name}.inprogress-{token}"
        fits = header_bytes(df) + total <= max_bytes
        if fits:
            write_csv(df, staging, single=True)
        else:
            write_csv_files(df, staging, max_bytes)
        files = [(path, size) for path, size, _ in fs.list_files(spark, staging) if path.endswith(".csv")]
        largest = max(size for _, size in files)
        if largest > max_bytes:
            raise RuntimeError(f"a file of {name} has {largest} bytes, more than {max_bytes}")
        _show(spark, files[0][0] if fits else staging, root, file_name, token)
        if fits:
            fs.remove(spark, staging)
        rows.append((name, count, len(files), largest))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, file_count bigint, largest_file_bytes bigint")


def snapshot_manifest(root: str, as_of: str | dt.date) -> dict[str, str]:
    """Table name -> location of each snapshot of an export."""
    day = as_of if isinstance(as_of, str) else as_of.isoformat()
    return {name: f"{root}/{name}_{day}.csv" for name in SNAPSHOT_TABLES}
