"""Daily staging: sales and stock reduced to one row per day, store and product.

These are the three staging tables of the weekly job. Sales are aggregated
*before* they meet the stock snapshots; joining first would repeat a day's
stock flags once per sales line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmetrics.functions.columns import all_not_null, col, fail_when, flag01
from shelfmetrics.schemas import KEY

PAIR = ["store_key", "prod_key"]
SNAPSHOT_COLUMNS = [
    "inventory_on_hand_qty",
    "inventory_on_order_qty",
    "out_of_stock_flg",
    "waste_qty",
    "promotion_flg",
    "next_delivery_dt",
]


def daily_sales(sales: DataFrame) -> DataFrame:
    """Units, revenue and cost per day, store and product.

    Every line counts, repeats included; returns net off. Sums skip NULLs and
    are NULL only when every value is NULL. Map-side partial aggregation keeps
    hot stores and products from concentrating raw lines in one task.
    """
    return (
        sales.where(all_not_null("trans_dt", "store_key", "prod_key"))
        .groupBy(F.col("trans_dt").alias("cal_dt"), "store_key", "prod_key")
        .agg(
            F.sum("sales_qty").cast("decimal(38,2)").alias("sales_qty"),
            F.sum("sales_amt").cast("decimal(38,2)").alias("sales_amt"),
            F.sum("sales_cost").cast("decimal(38,2)").alias("cost_amt"),
        )
    )


def sales_by_day(sales: DataFrame) -> DataFrame:
    """Per day, store and product (NULL keys kept as groups): summed measures and line count.

    :func:`daily_sales` is this table without its NULL-key groups; the line
    counts also tell how many lines a weekly job leaves out.
    """
    return sales.groupBy(F.col("trans_dt").alias("cal_dt"), "store_key", "prod_key").agg(
        F.sum("sales_qty").cast("decimal(38,2)").alias("sales_qty"),
        F.sum("sales_amt").cast("decimal(38,2)").alias("sales_amt"),
        F.sum("sales_cost").cast("decimal(38,2)").alias("cost_amt"),
        F.count(F.lit(1)).alias("lines"),
    )


# Rows that a task sorts at most, about 100 MB of snapshots.
SORTED_ROWS = 500_000


def dealt_by_key(inventory: DataFrame) -> DataFrame:
    """Snapshots dealt out by day, store and product, to more tasks the more rows there are.

    Left to itself, Spark merges what it shuffles into large parts, and each is sorted in
    memory. Rows are counted from the files' statistics and, where rows are filtered, the
    filter's columns.
    """
    return dealt(inventory, inventory.count(), KEY)


def dealt(df: DataFrame, rows: int, keys: list[str]) -> DataFrame:
    """Rows dealt out by ``keys`` for sorting, to more tasks the more ``rows`` there are."""
    tasks = -(-rows // SORTED_ROWS)
    few = tasks <= df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(*keys) if few else df.repartition(tasks, *keys)


def snapshot_groups(inventory: DataFrame) -> DataFrame:
    """One row per day, store and product (NULL keys kept as groups), with ``rows`` and ``differs``.

    All rows of a key are equal exactly when the least and the greatest are, NULLs
    counting as equal; of differing rows the least is returned. Nearly every key has a
    single row, so adding up before the shuffle would save nothing and hold all keys
    of an input split in memory: the rows are dealt out by key first.
    """
    row = F.struct(*SNAPSHOT_COLUMNS)
    groups = dealt_by_key(inventory).groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows"), F.min(row).alias("least"), F.max(row).alias("greatest"))
    return groups.select(*KEY, "least.*", "rows", (~F.col("least").eqNullSafe(F.col("greatest"))).alias("differs"))


def agreeing_snapshots(inventory: DataFrame) -> DataFrame:
    """One snapshot row per key; keys whose rows differ drop out."""
    return snapshot_groups(inventory).where(~F.col("differs")).drop("rows", "differs")


def unique_snapshots(inventory: DataFrame, fail_on_conflict: bool = True, keep_null_keys: bool = False) -> DataFrame:
    """One snapshot row per day, store and product, identical repeats merged.

    A key whose rows differ in any column aborts the job with that key in the
    error, since such rows would multiply sales.

    With ``keep_null_keys`` rows with a NULL key part stay as groups of their
    own (never checked, since they drop out of every staging table) and a
    ``rows`` column counts the source rows of each group.
    """
    groups = snapshot_groups(inventory if keep_null_keys else inventory.where(all_not_null(*KEY)))
    if fail_on_conflict:
        groups = groups.where(agreement("differs"))
    return groups.drop("differs") if keep_null_keys else groups.drop("rows", "differs")


def agreement(differs: str | Column) -> Column:
    """A filter that aborts the job, naming the key, where snapshots of one key differ."""
    message = F.concat(
        F.lit("differing inventory snapshots for cal_dt="),
        F.col("cal_dt").cast("string"),
        F.lit(", store_key="),
        F.col("store_key").cast("string"),
        F.lit(", prod_key="),
        F.col("prod_key").cast("string"),
    )
    return fail_when(all_not_null(*KEY) & col(differs), message)


def daily_inventory(inventory: DataFrame, fail_on_conflict: bool = True) -> DataFrame:
    """Daily stock staging with the stock levels renamed for the weekly metrics."""
    return inventory_stage(unique_snapshots(inventory, fail_on_conflict))


def inventory_stage(snaps: DataFrame) -> DataFrame:
    """Rename de-duplicated snapshot rows (non-NULL keys) for the weekly metrics."""
    return snaps.where(all_not_null(*KEY)).select(
        *KEY,
        F.col("inventory_on_hand_qty").alias("stock_on_hand_qty"),
        F.col("inventory_on_order_qty").alias("ordered_stock_qty"),
        flag01("out_of_stock_flg").alias("out_of_stock_flg"),
        F.col("cal_dt").alias("snapshot_dt"),
    )


def stock_value(stock_qty: str, sales_amt: str, sales_qty: str) -> F.Column:
    """Stock valued at the day's weighted selling price, exact decimal, 6 places.

    Decimal division rounds half-up to the result scale; a zero or NULL
    quantity gives NULL.
    """
    return F.try_divide(F.col(stock_qty) * F.col(sales_amt), F.col(sales_qty)).cast("decimal(38,6)")


def daily_fact(
    daily_sales_df: DataFrame,
    daily_inventory_df: DataFrame,
    low_stock: F.Column | None = None,
    stock_on_hand_amt: F.Column | None = None,
) -> DataFrame:
    """Align daily sales and stock on the key and flag the stock condition.

    A full outer join keeps out-of-stock days without sales and sales days
    without a snapshot. Both inputs are already hash-partitioned on the key
    by their aggregations, so the join adds no shuffle.

    ``low_stock`` (a boolean column) and ``stock_on_hand_amt`` (a decimal
    column) replace the default definitions: in stock but holding less than
    the day's net units sold, and stock valued at the day's selling price.
    """
    s = daily_sales_df.withColumn("_has_sales", F.lit(True))
    return _flagged_days(s.join(daily_inventory_df, KEY, "full"), low_stock, stock_on_hand_amt)


def _flagged_days(joined: DataFrame, low_stock: F.Column | None = None, stock_on_hand_amt: F.Column | None = None, more: tuple[str, ...] = ()) -> DataFrame:
    """Sales and stock of each day, 0 where nothing was sold, with the stock condition and ``more`` columns."""
    has_sales = F.col("_has_sales").isNotNull()

    def from_sales(c: str) -> F.Column:
        return F.when(has_sales, F.col(c)).otherwise(F.lit(0).cast("decimal(38,2)")).alias(c)

    out = joined.select(
        *KEY,
        from_sales("sales_qty"),
        from_sales("sales_amt"),
        from_sales("cost_amt"),
        "stock_on_hand_qty",
        "ordered_stock_qty",
        "snapshot_dt",
        F.coalesce(F.col("out_of_stock_flg"), F.lit(0)).alias("out_of_stock_flg"),
        *more,
    )
    if low_stock is None:
        low_stock = (F.col("out_of_stock_flg") == 0) & (F.col("stock_on_hand_qty") < F.col("sales_qty"))
    if stock_on_hand_amt is None:
        stock_on_hand_amt = stock_value("stock_on_hand_qty", "sales_amt", "sales_qty")
    return out.select(
        "*",
        F.when(low_stock, 1).otherwise(0).alias("low_stock_flg"),
        stock_on_hand_amt.cast("decimal(38,6)").alias("stock_on_hand_amt"),
    )


def daily_fact_by_item(sales_days: DataFrame, inventory: DataFrame) -> DataFrame:
    """The daily fact of :func:`sales_by_day` and of snapshots as they come, dealt out by store and product.

    Rows are those of :func:`daily_fact`, but NULL keys stay as groups, and ``lines`` and
    ``rows`` count the sales lines and snapshots of each. Differing snapshots of a key
    abort the job. A join would have to shuffle both sides by day, and then its rows again
    for any work by week; here all days of an item meet in one task at once.
    """
    sold = sales_days.select(*KEY, F.struct("sales_qty", "sales_amt", "cost_amt", "lines").alias("sold"))
    held = inventory.select(*KEY, F.struct(*SNAPSHOT_COLUMNS).alias("held"))
    days = sold.unionByName(held, allowMissingColumns=True).repartition(*PAIR).groupBy(*KEY).agg(
        F.max("sold").alias("sold"), F.min("held").alias("least"), F.max("held").alias("greatest"), F.count("held").alias("rows")
    )
    joined = days.where(agreement(~F.col("least").eqNullSafe(F.col("greatest")))).select(
        *KEY,
        "sold.*",
        F.when(F.col("sold").isNotNull(), True).alias("_has_sales"),
        F.col("least.inventory_on_hand_qty").alias("stock_on_hand_qty"),
        F.col("least.inventory_on_order_qty").alias("ordered_stock_qty"),
        flag01("least.out_of_stock_flg").alias("out_of_stock_flg"),
        F.when(F.col("rows") > 0, F.col("cal_dt")).alias("snapshot_dt"),
        "rows",
    )
    return _flagged_days(joined, more=("lines", "rows"))


def low_stock_days(daily_fact_df: DataFrame) -> DataFrame:
    """Days an item was in stock but held less than it sold that day."""
    return daily_fact_df.where(F.col("low_stock_flg") == 1).select(
        *KEY,
        "stock_on_hand_qty",
        "sales_qty",
        (F.col("sales_qty") - F.col("stock_on_hand_qty")).cast("decimal(38,2)").alias("shortfall_qty"),
    )


def stock_on_hand_value(daily_fact_df: DataFrame) -> DataFrame:
    """Each snapshot day's stock valued at the day's average selling price."""
    return daily_fact_df.where(
        F.col("snapshot_dt").isNotNull()
        & F.col("stock_on_hand_qty").isNotNull()
        & F.col("sales_amt").isNotNull()
        & F.col("sales_qty").isNotNull()
        & (F.col("sales_qty") != 0)
    ).select(
        *KEY,
        "stock_on_hand_qty",
        (F.col("sales_amt").cast("double") / F.col("sales_qty").cast("double")).alias("unit_price"),
        "stock_on_hand_amt",
    )
