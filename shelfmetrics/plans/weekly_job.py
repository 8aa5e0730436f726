"""The daily batch job: one snapshot of five tables in, four Parquet tables out.

1. Read the batch's five CSV snapshots with their declared schemas.
2. Reduce sales and snapshots to one row per day, store and product; a day, store
   and product with differing snapshots aborts the run (the check runs inside
   that aggregation).
3. Aggregate these days to weeks with all thirteen metrics, written to the shared
   work folder together with the numbers of source rows that have no place in the fact.
4. Publish the store, product and calendar dimensions and the fact as
   partitioned Parquet, each replacing its previous version whole, so a
   rerun yields the same tables.
5. Report how many rows were left out for a NULL key or a date outside the
   calendar, as a small table beside the outputs.

A snapshot that the job refuses raises :class:`UnfitSnapshot`.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmetrics.functions.columns import all_not_null
from shelfmetrics.operators import daily as DL
from shelfmetrics.operators import dimensions as D
from shelfmetrics.operators.calendar import calendar_integrity, date_weeks
from shelfmetrics.operators.weekly import WEEKLY_COLUMNS, weekly_groups
from shelfmetrics.schemas import KEY, SNAPSHOT_SCHEMAS, SNAPSHOT_TABLES
from shelfmetrics.session import materialize, together
from shelfmetrics.sources.csv import read_csv
from shelfmetrics.sources.parquet import read_partitioned, write_partitioned

OUTPUTS = ("weekly_fact", "store_dim", "product_dim", "calendar_dim")

DROP_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("rows", T.LongType()),
])


# Columns that count a table's source rows, and why rows of a table may be left out.
SOURCE_ROWS = {"sales": "lines", "inventory": "rows"}
LEFT_OUT = [(table, reason) for table in SOURCE_ROWS for reason in ("null_key", "outside_calendar")]

# Below the folder of the outputs; the leading underscore keeps it from being taken for one.
REPORT_FOLDER = "_left_out_rows"


class UnfitSnapshot(ValueError):
    """The job refuses the snapshot: a repeated calendar date or conflicting stock rows."""


@contextmanager
def refusals() -> Iterator[None]:
    """Turn what a check inside a Spark task raised into :class:`UnfitSnapshot`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if "USER_RAISED_EXCEPTION" not in str(error):
            raise
        raise UnfitSnapshot(str(error).split("\n")[0]) from error


@dataclass(frozen=True)
class RunRequest:
    """What one run reads and where it publishes.

    ``snapshots`` maps each source table to its CSV location, ``folders`` each
    output to its folder, and ``partition_columns`` an output to one of its
    columns (case aside) where the usual one does not suit. ``report`` is a
    folder for the report of left-out rows.
    """

    snapshots: dict[str, str]
    folders: dict[str, str]
    partition_columns: dict[str, str] = field(default_factory=dict)
    report: str | None = None


@dataclass
class Published:
    """Locations and partition columns of one run's outputs."""

    paths: dict[str, str]
    partition_columns: dict[str, str] = field(default_factory=lambda: dict(D.PARTITION_COLUMNS))
    schemas: dict[str, T.StructType] = field(default_factory=dict)
    dropped: list[tuple[str, str, int]] = field(default_factory=list)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return read_partitioned(spark, self.paths[name], self.schemas[name], self.partition_columns[name])


def publish_weekly_fact(df: DataFrame, path: str, by: str = D.PARTITION_COLUMNS["weekly_fact"]) -> None:
    """The weekly fact, one folder per week-end date unless told otherwise."""
    write_partitioned(df, path, by)


def publish_store_dim(df: DataFrame, path: str, by: str = D.PARTITION_COLUMNS["store_dim"]) -> None:
    """The store dimension, one folder per country code unless told otherwise."""
    write_partitioned(df, path, by)


def publish_product_dim(df: DataFrame, path: str, by: str = D.PARTITION_COLUMNS["product_dim"]) -> None:
    """The product dimension, one folder per product name unless told otherwise."""
    write_partitioned(df, path, by, small_folders=True)


def publish_calendar_dim(df: DataFrame, path: str, by: str = D.PARTITION_COLUMNS["calendar_dim"]) -> None:
    """The calendar dimension, one folder per week number (years share it) unless told otherwise."""
    write_partitioned(df, path, by)


PUBLISHERS = {
    "weekly_fact": publish_weekly_fact,
    "store_dim": publish_store_dim,
    "product_dim": publish_product_dim,
    "calendar_dim": publish_calendar_dim,
}


def read_batch(spark: SparkSession, manifest: dict[str, str]) -> dict[str, DataFrame]:
    """The five snapshots of a batch, typed; ``manifest`` maps table -> location."""
    missing = [t for t in SNAPSHOT_TABLES if t not in manifest]
    if missing:
        raise ValueError(f"batch manifest lacks tables: {', '.join(missing)}")
    return {t: read_csv(spark, manifest[t], SNAPSHOT_SCHEMAS[t]) for t in SNAPSHOT_TABLES}


def staged_weeks(tables: dict[str, DataFrame]) -> DataFrame:
    """The weekly fact's rows, and groups without a key or week, with numbers of left-out source rows.

    All days of an item are in one task from the first to the last aggregation. The
    result is written to the shared work folder, so the snapshot files are parsed a
    single time and a lost executor costs nothing: the published fact and the report
    of left-out rows both read it.
    """
    days = DL.daily_fact_by_item(DL.sales_by_day(tables["sales"]), tables["inventory"])
    dated = days.join(date_weeks(tables["calendar"]), "cal_dt", "left")
    keyed = all_not_null(*KEY)
    reasons = {"null_key": ~keyed, "outside_calendar": keyed & F.col("yr_wk_num").isNull()}
    numbers = {f"{table}_{reason}": F.sum(F.when(reasons[reason], F.col(SOURCE_ROWS[table]))) for table, reason in LEFT_OUT}
    with refusals():
        return materialize(weekly_groups(dated, more=numbers), "item_weeks")


def left_out_rows(weeks: DataFrame) -> list[tuple[str, str, int]]:
    """Source rows that the weekly fact leaves out, per table and reason."""
    totals = weeks.agg(*[F.coalesce(F.sum(f"{table}_{reason}"), F.lit(0)) for table, reason in LEFT_OUT]).first()
    return [(table, reason, int(n)) for (table, reason), n in zip(LEFT_OUT, totals, strict=True)]


def require_unique_calendar_dates(calendar: DataFrame, shown: int = 5) -> None:
    """Stop the job when the calendar lists a date more than once.

    The calendar is small and fixed in size, so this check is a tiny job.
    """
    dups = (
        calendar_integrity(calendar).where(F.col("check") == "duplicate_date").select("cal_dt", "detail").limit(shown).collect()
    )
    if dups:
        listed = ", ".join(f"{r['cal_dt']} ({r['detail']} rows)" for r in dups)
        raise UnfitSnapshot(f"calendar lists dates more than once: {listed}")


def chosen_columns(outputs: dict[str, list[str]], requested: dict[str, str]) -> dict[str, str]:
    """The partition column of each output, as requested or the usual one."""
    if unknown := sorted(set(requested) - set(outputs)):
        raise ValueError(f"no such outputs: {', '.join(unknown)}")
    chosen = {}
    for name, columns in outputs.items():
        by = requested.get(name) or D.PARTITION_COLUMNS[name]
        found = [c for c in columns if c.lower() == by.lower()]
        if not found:
            raise ValueError(f"{name} has no column {by} to partition by")
        chosen[name] = found[0]
    return chosen


def publish_outputs(
    spark: SparkSession, tables: dict[str, DataFrame], folders: dict[str, str], partition_columns: dict[str, str], check_calendar: bool = True, report: str | None = None
) -> Published:
    """Build the dimensions and the weekly fact and publish each in its folder, by its column."""
    if check_calendar:
        require_unique_calendar_dates(tables["calendar"])
    outputs = {
        "store_dim": D.store_dim(tables["store"]),
        "product_dim": D.product_dim(tables["product"]),
        "calendar_dim": D.calendar_dim(tables["calendar"]),
    }
    # The fact's columns do not depend on its rows, so a bad request is refused before any work.
    columns = {name: df.columns for name, df in outputs.items()} | {"weekly_fact": WEEKLY_COLUMNS}
    published = Published(dict(folders), chosen_columns(columns, partition_columns))
    weeks = staged_weeks(tables)
    outputs["weekly_fact"] = weeks.where(all_not_null("yr_wk_num", "store_key", "prod_key")).select(*WEEKLY_COLUMNS)
    published.schemas = {name: outputs[name].schema for name in OUTPUTS}
    with refusals():
        writes = [partial(PUBLISHERS[name], outputs[name], published.paths[name], published.partition_columns[name]) for name in OUTPUTS]
        published.dropped = together(spark, partial(left_out_rows, weeks), *writes)[0]
    if report:
        spark.createDataFrame(published.dropped, DROP_REPORT).coalesce(1).write.mode("overwrite").parquet(report)
    return published


def run_weekly_job(spark: SparkSession, tables: dict[str, DataFrame], output_root: str, check_calendar: bool = True) -> Published:
    """Build and publish the dimensions and the weekly fact below ``output_root``."""
    return publish_outputs(spark, tables, {name: f"{output_root}/{name}" for name in OUTPUTS}, {}, check_calendar, f"{output_root}/{REPORT_FOLDER}")


def run_request(spark: SparkSession, request: RunRequest) -> Published:
    """Run the weekly job as requested; a request that lacks a location or names an unknown column writes nothing."""
    lacking = [t for t in SNAPSHOT_TABLES if not request.snapshots.get(t)] + [o for o in OUTPUTS if not request.folders.get(o)]
    if lacking:
        raise ValueError(f"the request names no location for: {', '.join(lacking)}")
    return publish_outputs(spark, read_batch(spark, request.snapshots), request.folders, request.partition_columns, report=request.report)


def partition_report(spark: SparkSession, published: Published) -> DataFrame:
    """Per output: its partition column, that column's distinct values (NULL is one) and the rows read back."""
    reports = []
    for name in OUTPUTS:
        by = published.partition_columns[name]
        values = published.read(spark, name).groupBy(by).agg(F.count(F.lit(1)).alias("n"))
        totals = values.agg(F.count(F.lit(1)).alias("partition_count"), F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"))
        reports.append(totals.select(F.lit(name).alias("table_name"), F.lit(by.lower()).alias("partition_column"), "partition_count", "row_count"))
    return reduce(DataFrame.unionByName, reports)


def run_batch(spark: SparkSession, manifest: dict[str, str], output_root: str) -> Published:
    """Run the weekly job on one batch of CSV snapshots."""
    return run_weekly_job(spark, read_batch(spark, manifest), output_root)
