"""The thirteen weekly sales and stock metrics as aggregate columns.

Each function returns an aggregate ``Column`` over daily fact rows (one row
per day, store and product, see :func:`shelfmetrics.operators.daily.daily_fact`),
so the weekly fact computes them all in one partial + final aggregation.
Ratios are recomputed from their summed parts, never averaged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmetrics.functions.columns import ratio

DAYS_PER_WEEK = 7


def _sum0(c: Column, dtype: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(dtype)


def total_sales_qty() -> Column:
    return _sum0(F.col("sales_qty"), "decimal(38,2)").alias("total_sales_qty")


def total_sales_amt() -> Column:
    return _sum0(F.col("sales_amt"), "decimal(38,2)").alias("total_sales_amt")


def total_cost_amt() -> Column:
    return _sum0(F.col("cost_amt"), "decimal(38,2)").alias("total_cost_amt")


def eow_stock_on_hand_qty() -> Column:
    """Stock on hand of the week's latest snapshot (NULL if that value is NULL)."""
    return F.max_by("stock_on_hand_qty", "snapshot_dt").cast("decimal(38,2)").alias("eow_stock_on_hand_qty")


def eow_ordered_stock_qty() -> Column:
    return F.max_by("ordered_stock_qty", "snapshot_dt").cast("decimal(38,2)").alias("eow_ordered_stock_qty")


def no_stock_instances() -> Column:
    return F.sum(F.when(F.col("out_of_stock_flg") == 1, 1).otherwise(0)).cast("bigint").alias("no_stock_instances")


def low_stock_instances() -> Column:
    return F.sum(F.when(F.col("low_stock_flg") == 1, 1).otherwise(0)).cast("bigint").alias("low_stock_instances")


def no_stock_impact() -> Column:
    """Revenue taken on out-of-stock days."""
    return _sum0(
        F.when(F.col("out_of_stock_flg") == 1, F.coalesce(F.col("sales_amt"), F.lit(0))).otherwise(0),
        "decimal(38,2)",
    ).alias("no_stock_impact")


def potential_low_stock_impact() -> Column:
    """Revenue above the value of the stock held, summed over low-stock days.

    A day whose stock has no value (units sold and returned net to zero) adds 0.
    """
    gap = F.col("sales_amt") - F.col("stock_on_hand_amt")
    return _sum0(F.when(F.col("low_stock_flg") == 1, gap).otherwise(0), "decimal(38,6)").alias(
        "potential_low_stock_impact"
    )


def closing_on_last_day(column: str, alias: str) -> Column:
    """The stock value of the snapshot taken on the week's last day, else NULL."""
    return F.max(F.when(F.col("snapshot_dt") == F.col("week_end_dt"), F.col(column))).cast("decimal(38,2)").alias(alias)


def weekly_metrics(strict: bool = False) -> list[Column]:
    """Aggregates of the parts; the ratios are derived from them afterwards.

    Closing stock is the week's latest snapshot, or with ``strict`` only a
    snapshot on the week's last calendar day.
    """
    closing = (
        [closing_on_last_day("stock_on_hand_qty", "eow_stock_on_hand_qty"), closing_on_last_day("ordered_stock_qty", "eow_ordered_stock_qty")]
        if strict
        else [eow_stock_on_hand_qty(), eow_ordered_stock_qty()]
    )
    return [
        total_sales_qty(),
        total_sales_amt(),
        *closing,
        total_cost_amt(),
        potential_low_stock_impact(),
        no_stock_impact(),
        low_stock_instances(),
        no_stock_instances(),
    ]


def avg_sales_price() -> Column:
    return ratio("total_sales_amt", "total_sales_qty").alias("avg_sales_price")


def out_of_stock_pct() -> Column:
    return (F.col("no_stock_instances").cast("double") / DAYS_PER_WEEK).alias("out_of_stock_pct")


def in_stock_pct() -> Column:
    return (F.lit(1.0) - F.col("no_stock_instances").cast("double") / DAYS_PER_WEEK).alias("in_stock_pct")


def total_low_stock_impact() -> Column:
    return (F.col("no_stock_instances") + F.col("low_stock_instances")).cast("bigint").alias("total_low_stock_impact")


def weeks_of_supply() -> Column:
    return ratio("eow_stock_on_hand_qty", "total_sales_qty").alias("weeks_of_supply")
