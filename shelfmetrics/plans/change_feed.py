"""Keep the weekly fact up to date from whole exports, and hand on only its changed rows.

Every export holds the whole history, and between two of them lines of old weeks come
late, are corrected or withdrawn. Each export is reduced once to one row per day, store
and product, with a fingerprint of its figures. These do not depend on the order of the
source rows or on repeated snapshots. Days whose fingerprint differs from the export
before tell which weeks of which items have changed; only those rows of the fact are
computed again and compared, and only the ``cal_dt`` partitions that hold a difference
are written.

The fact, the daily rows that the next export is compared with, and the changed rows make
one version (see :mod:`shelfmetrics.plans.versions`), so a stopped run leaves all three as
they were, and the same export taken twice gives no change.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmetrics.operators.calendar import days_with_week
from shelfmetrics.operators.daily import daily_fact, daily_inventory, daily_sales
from shelfmetrics.operators.weekly import WEEKLY_KEY, weekly_fact_from_dated
from shelfmetrics.plans import versions
from shelfmetrics.plans.weekly_job import refusals, require_unique_calendar_dates
from shelfmetrics.schemas import KEY
from shelfmetrics.session import materialize

FACT, DAYS, CHANGES = "weekly_fact", "daily_stage", "changes"
NO_CHANGES = (
    "batch_dt date, yr_wk_num int, store_key bigint, prod_key bigint, change string, old_sales_amt decimal(38,2), "
    "new_sales_amt decimal(38,2), old_stock_qty decimal(38,2), new_stock_qty decimal(38,2)"
)


def with_fingerprint(daily: DataFrame) -> DataFrame:
    """Daily rows with a hash of all their columns but the key; a NULL counts as a value of its own."""
    values = [c for c in daily.columns if c not in KEY]
    return daily.withColumn("print", F.xxhash64(*values, *[F.col(c).isNull() for c in values]))


def changed_items(days: DataFrame, before: DataFrame | None) -> DataFrame:
    """Weeks of items for which a day is new, gone or different."""
    columns = [*KEY, "yr_wk_num", "print"]
    both = days.select(columns) if before is None else days.select(columns).unionByName(before.select(columns))
    once = both.groupBy(columns).agg(F.count(F.lit(1)).alias("n")).where("n = 1 AND yr_wk_num IS NOT NULL")
    return once.select(WEEKLY_KEY).distinct()


def differing_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of a fact that two states do not share: key, ``change``, and all columns as ``before`` and ``after``."""
    one = old.select(*WEEKLY_KEY, F.struct(*new.columns).alias("before"))
    other = new.select(*WEEKLY_KEY, F.struct(*new.columns).alias("after"))
    change = F.when(F.col("before").isNull(), "inserted").when(F.col("after").isNull(), "deleted").otherwise("updated")
    return one.join(other, WEEKLY_KEY, "full").where(~F.col("before").eqNullSafe(F.col("after"))).select(*WEEKLY_KEY, change.alias("change"), "before", "after")


def take_export(spark: SparkSession, root: str, label: str, sales: DataFrame, inventory: DataFrame, calendar: DataFrame) -> versions.Version | None:
    """Bring the fact below ``root`` up to date with one export; None if nothing has changed.

    Raises ``UnfitSnapshot`` on an export that the weekly job refuses, and leaves the fact
    as it was.
    """
    require_unique_calendar_dates(calendar)
    before = versions.current(spark, root)
    with refusals():
        daily = daily_fact(daily_sales(sales), daily_inventory(inventory))
        days = versions.write_output(root, DAYS, with_fingerprint(days_with_week(daily, calendar)), None)
    now = versions.Version(0, label, {DAYS: days})
    staged = versions.read(spark, root, now, DAYS)
    touched = materialize(changed_items(staged, before and versions.read(spark, root, before, DAYS)), "changed_items")
    if touched.isEmpty():
        return None
    fresh = materialize(weekly_fact_from_dated(staged.join(touched, WEEKLY_KEY, "left_semi")), "changed_weeks")
    old = versions.read(spark, root, before, FACT) if before else spark.createDataFrame([], fresh.schema)
    outputs = {DAYS: days, CHANGES: versions.write_output(root, CHANGES, differing_rows(old.join(touched, WEEKLY_KEY, "left_semi"), fresh), None)}
    changes = versions.read(spark, root, versions.Version(0, label, outputs), CHANGES)
    weeks = [r[0] for r in changes.select(F.coalesce("after.cal_dt", "before.cal_dt")).distinct().collect()]
    if before:
        rows = old.where(F.col("cal_dt").isin(weeks)).join(touched, WEEKLY_KEY, "left_anti").unionByName(fresh.where(F.col("cal_dt").isin(weeks)))
        outputs[FACT] = versions.replace_partitions(spark, root, FACT, before.outputs[FACT], rows, weeks)
    else:
        outputs[FACT] = versions.write_output(root, FACT, fresh, "cal_dt")
    made = versions.commit(spark, root, label, outputs)
    versions.switch(spark, root, made.number)
    return made


def measures_changed(spark: SparkSession, root: str) -> DataFrame:
    """The changed rows of every export taken so far, with revenue and closing stock before and after."""
    parts = [
        versions.read(spark, root, made, CHANGES).select(
            F.lit(made.label).cast("date").alias("batch_dt"), *WEEKLY_KEY, "change",
            F.col("before.total_sales_amt").alias("old_sales_amt"), F.col("after.total_sales_amt").alias("new_sales_amt"),
            F.col("before.eow_stock_on_hand_qty").alias("old_stock_qty"), F.col("after.eow_stock_on_hand_qty").alias("new_stock_qty"),
        )
        for made in versions.versions(spark, root)
    ]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], NO_CHANGES)
