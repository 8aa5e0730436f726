"""Stock planning per store and product: order proposals and the weekly stock ledger.

Both reduce sales and snapshots to one row per day, store and product before
they meet, so a hot store or product costs a task no more than its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmetrics.functions.columns import all_not_null
from shelfmetrics.operators.daily import agreeing_snapshots
from shelfmetrics.schemas import KEY

PAIR = ["store_key", "prod_key"]
ACTIVE = 1
QTY = "decimal(38,2)"


def order_proposal(
    inventory: DataFrame, sales: DataFrame, products: DataFrame, cover_days: int = 14, history_days: int = 28
) -> DataFrame:
    """How much each store should order of each active product on the last snapshot day.

    The order lifts stock and open orders to ``cover_days`` of the mean daily
    units of the last ``history_days``, or of the days since the item first
    appeared when those are fewer. It is a whole number of units, never
    negative. Items whose snapshots of the day differ drop out.
    """
    day = F.lit(inventory.agg(F.max("cal_dt")).first()[0]).cast("date")  # a literal prunes the scans
    today = agreeing_snapshots(inventory.where((F.col("cal_dt") == day) & all_not_null(*PAIR, "inventory_on_hand_qty")))
    position = F.col("inventory_on_hand_qty") + F.coalesce("inventory_on_order_qty", F.lit(0))
    stock = today.join(products.where(F.col("status_code") == ACTIVE).select("prod_key"), "prod_key", "left_semi").select(
        *PAIR, position.cast(QTY).alias("stock_position")
    )
    recent = F.col("trans_dt").between(F.date_sub(day, history_days - 1), day)
    sold = sales.where(all_not_null(*PAIR)).groupBy(*PAIR).agg(
        F.sum(F.when(recent, F.col("sales_qty"))).alias("units"), F.min("trans_dt").alias("first_sale")
    )
    seen = inventory.where(all_not_null(*PAIR)).groupBy(*PAIR).agg(F.min("cal_dt").alias("first_snapshot"))
    observed = F.least(F.datediff(day, F.least("first_sale", "first_snapshot")) + 1, F.lit(history_days))
    items = stock.join(seen, PAIR).join(sold, PAIR, "left").select(
        *PAIR,
        F.coalesce("units", F.lit(0)).cast(QTY).alias("units_sold"),
        observed.cast("int").alias("days_observed"),
        "stock_position",
    )
    # In hundredths of a unit and whole days, so that rounding up is exact.
    lacking = (F.col("units_sold") * 100).cast("bigint") * cover_days - (F.col("stock_position") * 100).cast("bigint") * F.col("days_observed")
    order = items.withColumn("_lacking", lacking).withColumn("_unit", F.col("days_observed").cast("bigint") * 100)
    whole = F.when(F.col("_lacking") > 0, F.expr("(_lacking + _unit - 1) div _unit")).otherwise(F.lit(0))
    return order.select(*items.columns, whole.cast(QTY).alias("order_qty"))


def weekly_stock_ledger(inventory: DataFrame, sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Opening stock, deliveries, sales, write-offs, losses and closing stock per week and item.

    Each snapshot is compared with the item's previous one. What sales and
    write-offs do not explain is a delivery when stock is higher than
    expected, else a loss. Dates without one certain week and snapshots
    without a stock level, or with differing rows, are skipped over.
    """
    weeks = (
        calendar.groupBy("cal_dt")
        .agg(F.min("yr_wk_num").alias("yr_wk_num"), F.max("yr_wk_num").alias("_hi"))
        .where(F.col("yr_wk_num") == F.col("_hi"))
        .drop("_hi")
    )
    known = inventory.where(all_not_null(*KEY, "inventory_on_hand_qty"))
    stock = agreeing_snapshots(known).join(weeks, "cal_dt").select(
        *KEY, "yr_wk_num", F.col("inventory_on_hand_qty").alias("on_hand"), F.coalesce("waste_qty", F.lit(0)).alias("waste")
    )
    units = sales.where(all_not_null("trans_dt", *PAIR)).groupBy(F.col("trans_dt").alias("cal_dt"), *PAIR).agg(F.sum("sales_qty").alias("units"))

    # Units sold between two snapshots are the difference of the running totals on their days.
    by_day = Window.partitionBy(*PAIR).orderBy("cal_dt")
    running = F.sum(F.coalesce("units", F.lit(0))).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    days = stock.join(units, KEY, "full").withColumn("sold_so_far", running).where(F.col("on_hand").isNotNull())
    compared = days.select(
        "*", F.lag("on_hand").over(by_day).alias("before"), (F.col("sold_so_far") - F.lag("sold_so_far").over(by_day)).alias("sold")
    ).where(F.col("before").isNotNull())
    gap = F.col("on_hand") - F.col("before") + F.col("sold") + F.col("waste")
    zero = F.lit(0).cast(QTY)
    totals = {
        "opening_qty": F.min_by("before", "cal_dt"),
        "received_qty": F.sum(F.greatest(gap.cast(QTY), zero)),
        "sold_qty": F.sum("sold"),
        "waste_qty": F.sum("waste"),
        "lost_qty": F.sum(F.greatest((-gap).cast(QTY), zero)),
        "closing_qty": F.max_by("on_hand", "cal_dt"),
    }
    return compared.groupBy("yr_wk_num", *PAIR).agg(*[total.cast(QTY).alias(name) for name, total in totals.items()])
