"""The weekly fact: one row per business week, store and product.

Plan: daily sales (partial + final aggregate) and daily stock (one aggregate)
meet in a co-partitioned full outer join; the calendar's date -> week lookup
is broadcast; one more partial + final aggregate produces all metrics. Three
fact-side shuffles in total, each after map-side reduction, so a store or
product holding a large share of the lines never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from shelfmetrics.functions import metrics as M
from shelfmetrics.operators.calendar import days_with_week
from shelfmetrics.operators.daily import daily_fact, daily_inventory, daily_sales

WEEKLY_KEY = ["yr_wk_num", "store_key", "prod_key"]

WEEKLY_COLUMNS = [
    "yr_wk_num",
    "cal_dt",
    "store_key",
    "prod_key",
    "total_sales_qty",
    "total_sales_amt",
    "avg_sales_price",
    "eow_stock_on_hand_qty",
    "eow_ordered_stock_qty",
    "total_cost_amt",
    "out_of_stock_pct",
    "in_stock_pct",
    "total_low_stock_impact",
    "potential_low_stock_impact",
    "no_stock_impact",
    "low_stock_instances",
    "no_stock_instances",
    "weeks_of_supply",
]


def weekly_fact_from_daily(daily_fact_df: DataFrame, calendar: DataFrame, strict: bool = False) -> DataFrame:
    """Aggregate daily fact rows to weeks and derive the ratio metrics."""
    return weekly_fact_from_dated(days_with_week(daily_fact_df, calendar), strict)


def weekly_fact_from_dated(dated: DataFrame, strict: bool = False) -> DataFrame:
    """As :func:`weekly_fact_from_daily`, from daily rows that have their week; rows without one drop out."""
    return weekly_groups(dated.where("yr_wk_num IS NOT NULL"), strict)


def weekly_groups(dated: DataFrame, strict: bool = False, more: dict[str, Column] | None = None) -> DataFrame:
    """One row per week, store and product, NULLs among them included, with ``more`` aggregates."""
    more = more or {}
    agg = (
        dated.groupBy("yr_wk_num", "week_end_dt", "store_key", "prod_key")
        .agg(*M.weekly_metrics(strict), *[c.alias(name) for name, c in more.items()])
        .withColumnRenamed("week_end_dt", "cal_dt")
    )
    return agg.select(
        "yr_wk_num",
        "cal_dt",
        "store_key",
        "prod_key",
        "total_sales_qty",
        "total_sales_amt",
        M.avg_sales_price(),
        "eow_stock_on_hand_qty",
        "eow_ordered_stock_qty",
        "total_cost_amt",
        M.out_of_stock_pct(),
        M.in_stock_pct(),
        M.total_low_stock_impact(),
        "potential_low_stock_impact",
        "no_stock_impact",
        "low_stock_instances",
        "no_stock_instances",
        M.weeks_of_supply(),
        *more,
    )


def weekly_fact(sales: DataFrame, inventory: DataFrame, calendar: DataFrame, strict: bool = False) -> DataFrame:
    """Week x store x product fact with the thirteen metrics and in-stock share."""
    daily = daily_fact(daily_sales(sales), daily_inventory(inventory))
    return weekly_fact_from_daily(daily, calendar, strict)
