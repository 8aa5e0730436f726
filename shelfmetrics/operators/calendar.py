"""The retail calendar: business weeks, week-end dates and integrity checks.

The calendar has one row per day and a fixed size, so the week lookups built
from it are small; Spark's size-based join selection broadcasts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmetrics.functions.columns import fail_when


def week_end_dates(calendar: DataFrame) -> DataFrame:
    """First and last calendar day and the number of days of each business week."""
    return (
        calendar.where(F.col("yr_wk_num").isNotNull())
        .groupBy("yr_wk_num")
        .agg(
            F.min("cal_dt").alias("week_start_dt"),
            F.max("cal_dt").alias("week_end_dt"),
            F.count_distinct("cal_dt").alias("day_count"),
        )
    )


def date_weeks(calendar: DataFrame, fail_on_conflict: bool = True) -> DataFrame:
    """One row per calendar date: its business week and that week's last date.

    Identical calendar rows count once, and a date without a week has NULL for
    both. A date listed under two different weeks aborts the job, since it
    would count its sales twice.
    """
    days = calendar.where(F.col("cal_dt").isNotNull())
    per_day = days.groupBy("cal_dt").agg(
        F.min("yr_wk_num").alias("yr_wk_num"), F.max("yr_wk_num").alias("_wk_hi")
    )
    if fail_on_conflict:
        per_day = per_day.where(
            fail_when(
                F.col("yr_wk_num") != F.col("_wk_hi"),
                F.concat(F.lit("calendar date in two weeks: "), F.col("cal_dt").cast("string")),
            )
        )
    ends = week_end_dates(calendar).select("yr_wk_num", "week_end_dt")
    return per_day.select("cal_dt", "yr_wk_num").join(ends, "yr_wk_num", "left").select("cal_dt", "yr_wk_num", "week_end_dt")


def days_with_week(daily_fact_df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Attach each daily row's business week and week-end date; days that the calendar lacks drop out."""
    return daily_fact_df.join(date_weeks(calendar), "cal_dt")


def calendar_integrity(calendar: DataFrame) -> DataFrame:
    """One row per problem: duplicate, missing or inconsistent dates and weeks."""
    cal = calendar
    dup = (
        cal.where(F.col("cal_dt").isNotNull())
        .groupBy("cal_dt")
        .agg(F.count(F.lit(1)).alias("detail"))
        .where(F.col("detail") > 1)
        .select(F.lit("duplicate_date").alias("check"), "cal_dt", F.lit(None).cast("int").alias("yr_wk_num"), "detail")
    )
    bounds = cal.agg(F.min("cal_dt").alias("lo"), F.max("cal_dt").alias("hi"))
    all_days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("cal_dt"))
    present = cal.select("cal_dt").where(F.col("cal_dt").isNotNull()).distinct()
    missing = all_days.join(present, "cal_dt", "left_anti").select(
        F.lit("missing_date").alias("check"),
        "cal_dt",
        F.lit(None).cast("int").alias("yr_wk_num"),
        F.lit(None).cast("bigint").alias("detail"),
    )
    weeks = (
        cal.where(F.col("yr_wk_num").isNotNull() & F.col("cal_dt").isNotNull())
        .groupBy("yr_wk_num")
        .agg(
            F.count_distinct("cal_dt").alias("n"),
            F.min("cal_dt").alias("lo"),
            F.max("cal_dt").alias("hi"),
        )
    )
    # The week table has one row per business week of a fixed-size calendar,
    # so a global window over it is small.
    whole = Window.partitionBy()
    wk = weeks.select(
        "*",
        F.min("yr_wk_num").over(whole).alias("first_wk"),
        F.max("yr_wk_num").over(whole).alias("last_wk"),
    )
    short = wk.where(
        (F.col("n") < 7) & (F.col("yr_wk_num") != F.col("first_wk")) & (F.col("yr_wk_num") != F.col("last_wk"))
    ).select(F.lit("short_week").alias("check"), F.lit(None).cast("date").alias("cal_dt"), "yr_wk_num", F.col("n").cast("bigint").alias("detail"))
    split = weeks.where(F.datediff("hi", "lo") + 1 != F.col("n")).select(
        F.lit("split_week").alias("check"),
        F.lit(None).cast("date").alias("cal_dt"),
        "yr_wk_num",
        F.lit(None).cast("bigint").alias("detail"),
    )
    bad = (
        cal.where(
            ~F.coalesce(F.col("yr_mnth_num") == F.col("yr_num") * 100 + F.col("mnth_num"), F.lit(False))
            | ~F.coalesce(F.col("yr_qtr_num") == F.col("yr_num") * 10 + F.col("qtr_num"), F.lit(False))
        )
        .select(
            F.lit("bad_derived").alias("check"),
            "cal_dt",
            F.lit(None).cast("int").alias("yr_wk_num"),
            F.lit(None).cast("bigint").alias("detail"),
        )
        .distinct()
    )
    return dup.unionByName(missing).unionByName(short).unionByName(split).unionByName(bad)
