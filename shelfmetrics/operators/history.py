"""Per-item history over days: gaps, streaks, carry-forward and anomalies.

Windows here are partitioned by store and product (or by store) over dates
that were first reduced to one row per day, so a window partition holds at
most one row per calendar day however hot the item is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmetrics.functions.columns import all_not_null
from shelfmetrics.operators.daily import dealt
from shelfmetrics.schemas import KEY

PAIR = ["store_key", "prod_key"]


def calendar_index(calendar: DataFrame) -> DataFrame:
    """Distinct calendar dates numbered 1, 2, ... in date order.

    The calendar has one row per day and a fixed size, so a single ordered
    window over it is small.
    """
    days = calendar.select("cal_dt").where(F.col("cal_dt").isNotNull()).distinct()
    return days.select("cal_dt", F.row_number().over(Window.orderBy("cal_dt")).alias("day_idx"))


def inventory_snapshot_gaps(inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Runs of calendar days without a snapshot inside each item's snapshot history."""
    idx = calendar_index(calendar)
    snaps = inventory.where(all_not_null(*KEY)).select(*KEY).distinct().join(idx, "cal_dt")
    w = Window.partitionBy(*PAIR).orderBy("day_idx")
    nxt = snaps.select(*PAIR, "day_idx", F.lead("day_idx").over(w).alias("next_idx"))
    gaps = nxt.where(F.col("next_idx") - F.col("day_idx") > 1).select(
        *PAIR,
        (F.col("day_idx") + 1).alias("start_idx"),
        (F.col("next_idx") - 1).alias("end_idx"),
        (F.col("next_idx") - F.col("day_idx") - 1).cast("int").alias("gap_days"),
    )
    starts = idx.select(F.col("day_idx").alias("start_idx"), F.col("cal_dt").alias("gap_start"))
    ends = idx.select(F.col("day_idx").alias("end_idx"), F.col("cal_dt").alias("gap_end"))
    return gaps.join(starts, "start_idx").join(ends, "end_idx").select(*PAIR, "gap_start", "gap_end", "gap_days")


def stockout_streaks(daily_inventory: DataFrame) -> DataFrame:
    """Maximal runs of consecutive dates on which an item was out of stock."""
    out = daily_inventory.where(F.col("out_of_stock_flg") == 1).select(*PAIR, "cal_dt")
    w = Window.partitionBy(*PAIR).orderBy("cal_dt")
    grouped = out.select(*PAIR, "cal_dt", F.date_sub("cal_dt", F.row_number().over(w)).alias("_island"))
    return grouped.groupBy(*PAIR, "_island").agg(
        F.min("cal_dt").alias("streak_start"),
        F.max("cal_dt").alias("streak_end"),
        F.count(F.lit(1)).cast("int").alias("streak_days"),
    ).drop("_island")


def last_weeks(calendar: DataFrame, weeks: int) -> DataFrame:
    """Calendar dates of the calendar's last ``weeks`` distinct business weeks."""
    recent = (
        calendar.select("yr_wk_num").where(F.col("yr_wk_num").isNotNull()).distinct()
        .orderBy(F.col("yr_wk_num").desc())
        .limit(weeks)
    )
    return calendar.join(recent, "yr_wk_num", "left_semi").select("cal_dt", "yr_wk_num").distinct()


def dead_stock_pairs(daily_sales: DataFrame, daily_inventory: DataFrame, calendar: DataFrame, weeks: int = 8) -> DataFrame:
    """Items holding stock at their latest snapshot but unsold in the last weeks."""
    window_days = last_weeks(calendar, weeks).select("cal_dt", F.lit(True).alias("_recent"))
    sold = daily_sales.where(F.col("sales_qty") > 0).join(window_days, "cal_dt", "left")
    per_pair_sales = sold.groupBy(*PAIR).agg(
        F.max("cal_dt").alias("last_sale_dt"), F.max(F.col("_recent").isNotNull()).alias("_sold_recently")
    )
    latest = daily_inventory.groupBy(*PAIR).agg(
        F.max("cal_dt").alias("last_snapshot_dt"),
        F.max_by("stock_on_hand_qty", "cal_dt").alias("stock_on_hand_qty"),
    )
    return (
        latest.where(F.col("stock_on_hand_qty") > 0)
        .join(per_pair_sales, PAIR, "left")
        .where(~F.coalesce(F.col("_sold_recently"), F.lit(False)))
        .select(*PAIR, "last_snapshot_dt", "stock_on_hand_qty", "last_sale_dt")
    )


def sales_without_snapshot(daily_sales: DataFrame, daily_inventory: DataFrame) -> DataFrame:
    """Per item: sales days without a same-day snapshot, and whether any snapshot exists."""
    snaps = daily_inventory.select(*KEY)
    blind = daily_sales.join(snaps, KEY, "left_anti")
    per_pair = blind.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("sales_qty").cast("decimal(38,2)").alias("sales_qty"),
        F.sum("sales_amt").cast("decimal(38,2)").alias("sales_amt"),
    )
    any_snap = daily_inventory.select(*PAIR).distinct().withColumn("has_any_snapshot", F.lit(True))
    return per_pair.join(any_snap, PAIR, "left").select(
        *PAIR, "days", "sales_qty", "sales_amt", F.coalesce("has_any_snapshot", F.lit(False)).alias("has_any_snapshot")
    )


def stock_carry_forward(daily_sales: DataFrame, daily_inventory: DataFrame, rows: int = 0) -> DataFrame:
    """As-of join: each daily sales row with the latest snapshot on or before its day.

    Sales days and snapshot days of an item are merged into one date-ordered
    sequence (a snapshot sorts before a sale of the same day); the last
    snapshot seen so far is carried forward with ``last(..., ignorenulls)``.
    The more ``rows`` of sales and snapshots there are, the more tasks share the sorting.
    """
    s = daily_sales.select(*KEY, "sales_qty", F.lit(1).alias("_kind"), F.lit(None).alias("_snap"))
    i = daily_inventory.select(
        *KEY,
        F.lit(None).cast("decimal(38,2)").alias("sales_qty"),
        F.lit(0).alias("_kind"),
        F.struct(F.col("cal_dt").alias("dt"), F.col("stock_on_hand_qty").alias("qty")).alias("_snap"),
    )
    s = s.withColumn("_snap", F.lit(None).cast(i.schema["_snap"].dataType))
    w = (
        Window.partitionBy(*PAIR)
        .orderBy("cal_dt", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    days = dealt(s.unionByName(i), rows, PAIR)
    merged = days.select(*KEY, "sales_qty", "_kind", F.last("_snap", ignorenulls=True).over(w).alias("known"))
    return merged.where(F.col("_kind") == 1).select(
        *KEY,
        "sales_qty",
        F.col("known.dt").alias("known_snapshot_dt"),
        F.col("known.qty").alias("known_stock_qty"),
        F.datediff("cal_dt", F.col("known.dt")).alias("days_stale"),
    )


def daily_store_revenue(sales: DataFrame) -> DataFrame:
    return (
        sales.where(all_not_null("store_key", "trans_dt"))
        .groupBy("store_key", "trans_dt")
        .agg(F.sum("sales_amt").cast("decimal(38,2)").alias("revenue"))
    )


def daily_sales_anomalies(sales: DataFrame, weeks: int = 8, min_refs: int = 4, threshold: float = 3.0) -> DataFrame:
    """Store-days whose revenue departs sharply from the same weekday in prior weeks.

    Each store-day with sales is compared with the same weekday 1..``weeks``
    weeks earlier (days before the store's first sale excluded, days without
    sales counting 0), by a z-score against those references.
    """
    rev = daily_store_revenue(sales)
    first = rev.groupBy("store_key").agg(F.min("trans_dt").alias("first_dt"))
    days = rev.join(first, "store_key")
    refs = days.select(
        "store_key", "trans_dt", "revenue", "first_dt", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("k")
    ).select("store_key", "trans_dt", "revenue", F.date_sub("trans_dt", F.col("k") * 7).alias("ref_dt"), "first_dt")
    refs = refs.where(F.col("ref_dt") >= F.col("first_dt"))
    ref_rev = rev.select("store_key", F.col("trans_dt").alias("ref_dt"), F.col("revenue").alias("ref_revenue"))
    joined = refs.join(ref_rev, ["store_key", "ref_dt"], "left").select(
        "store_key", "trans_dt", "revenue", F.coalesce(F.col("ref_revenue").cast("double"), F.lit(0.0)).alias("x")
    )
    stats = joined.groupBy("store_key", "trans_dt", "revenue").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("ref_mean"), F.stddev_samp("x").alias("ref_sd")
    )
    z = F.try_divide(F.col("revenue").cast("double") - F.col("ref_mean"), F.col("ref_sd"))
    return (
        stats.where(F.col("n") >= min_refs)
        .select("store_key", "trans_dt", "revenue", "ref_mean", "ref_sd", z.alias("z"))
        .where(F.abs("z") >= threshold)
    )


def replenishment_lead_time(daily_inventory: DataFrame) -> DataFrame:
    """Days from the start of each stock-out streak to the next snapshot holding stock.

    A snapshot holds stock when it is not flagged out of stock and its stock
    on hand is above 0. Streaks not yet followed by such a snapshot have a
    NULL restock date and lead time.
    """
    streaks = stockout_streaks(daily_inventory)
    in_stock = (F.col("out_of_stock_flg") == 0) & (F.col("stock_on_hand_qty") > 0)
    # From the latest day backwards, so the frame only grows and one running minimum serves it.
    after = Window.partitionBy(*PAIR).orderBy(F.desc("cal_dt")).rowsBetween(Window.unboundedPreceding, -1)
    nxt = daily_inventory.select(
        *PAIR, F.col("cal_dt").alias("streak_end"), F.min(F.when(in_stock, F.col("cal_dt"))).over(after).alias("restocked_dt")
    )
    return streaks.join(nxt, [*PAIR, "streak_end"], "left").select(
        *PAIR, "streak_start", "streak_end", "restocked_dt", F.datediff("restocked_dt", "streak_start").alias("lead_days")
    )
