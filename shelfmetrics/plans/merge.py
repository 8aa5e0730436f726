"""Incremental upsert of the published weekly fact after a new daily batch.

Exports are cumulative and cut off by date, so a batch cut off at ``t1``
differs from the previous one at ``t0`` only in rows dated after ``t0``.
Only the business weeks containing such dates can change; each week's rows
depend on that week's days alone. Those weeks are recomputed from the new
batch restricted to their dates. Their ``cal_dt`` partitions (one per week:
its last day) are written anew, and a new version of the table takes them
together with the old partitions of all other weeks. Readers go from the old
version to the new one at once, wherever a merge may stop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmetrics.operators.calendar import date_weeks
from shelfmetrics.operators.weekly import weekly_fact
from shelfmetrics.plans import versions


def touched_weeks(calendar: DataFrame, t0: str | dt.date, t1: str | dt.date) -> DataFrame:
    """Calendar dates of the business weeks holding any date in (t0, t1]."""
    lo, hi = F.lit(str(t0)).cast("date"), F.lit(str(t1)).cast("date")
    weeks = calendar.where((F.col("cal_dt") > lo) & (F.col("cal_dt") <= hi)).select("yr_wk_num").distinct()
    return calendar.join(weeks, "yr_wk_num", "left_semi").select("cal_dt").distinct()


def recompute_touched(tables: dict[str, DataFrame], t0: str | dt.date, t1: str | dt.date) -> DataFrame:
    """Weekly fact rows of the touched weeks, from the batch cut off at ``t1``."""
    days = touched_weeks(tables["calendar"], t0, t1)
    # The literal bounds reach the scans, so history outside them is not read.
    first, last = days.agg(F.min("cal_dt"), F.max("cal_dt")).first()
    sales = tables["sales"].where(F.col("trans_dt").between(F.lit(first), F.lit(last))).join(days.withColumnRenamed("cal_dt", "trans_dt"), "trans_dt", "left_semi")
    inventory = tables["inventory"].where(F.col("cal_dt").between(F.lit(first), F.lit(last))).join(days, "cal_dt", "left_semi")
    calendar = tables["calendar"]
    return weekly_fact(sales, inventory, calendar)


def merge_weekly_fact(spark: SparkSession, tables: dict[str, DataFrame], root: str, t0: str | dt.date, t1: str | dt.date) -> versions.Version:
    """A version of the fact published below ``root`` with the weeks touched since ``t0`` as of ``t1``.

    A merge that has been done already is not repeated.
    """
    before = versions.current(spark, root)
    if before.label == str(t1):
        return before
    touched = date_weeks(tables["calendar"]).join(touched_weeks(tables["calendar"], t0, t1), "cal_dt", "left_semi")
    ends = [row[0] for row in touched.select("week_end_dt").distinct().collect()]
    fact = versions.replace_partitions(spark, root, "weekly_fact", before.outputs["weekly_fact"], recompute_touched(tables, t0, t1), ends)
    merged = versions.commit(spark, root, str(t1), {**before.outputs, "weekly_fact": fact})
    versions.switch(spark, root, merged.number)
    return merged
