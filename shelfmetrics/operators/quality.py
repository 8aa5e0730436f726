"""Data-quality reports on the raw tables.

Each report groups the table it checks. Where groups are large they are
pre-aggregated map-side, where nearly all are single rows they are sorted; lookups against dimensions join the already-reduced keys,
never raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmetrics.functions.columns import all_not_null
from shelfmetrics.schemas import INVENTORY, KEY, SALES

SALES_COLUMNS = [f.name for f in SALES.fields]
INVENTORY_COLUMNS = [f.name for f in INVENTORY.fields]


def duplicate_sales_lines(sales: DataFrame) -> DataFrame:
    """Sales lines occurring more than once with every column equal (NULL = NULL).

    Hardly any line has a copy, so counting before the shuffle would save nothing and
    hold every line of an input split in memory. Equal lines are sorted side by side
    instead, and the last of them tells their number.
    """
    copies = Window.partitionBy(*SALES_COLUMNS).orderBy("trans_id")
    lines = sales.select(
        *SALES_COLUMNS, F.row_number().over(copies).cast("bigint").alias("copies"), F.lead(F.lit(True), 1, False).over(copies).alias("_more")
    )
    return lines.where(~F.col("_more") & (F.col("copies") > 1)).drop("_more")


def orphan_sales_keys(sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Store and product keys of sales lines that no dimension row carries."""

    # One pass over the lines: both reports roll up the same (store, product)
    # aggregate, whose shuffle Spark reuses.
    per_pair = sales.groupBy("store_key", "prod_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("sales_amt").cast("decimal(38,2)").alias("a")
    )

    def orphans(kind: str, key: str, dim: DataFrame) -> DataFrame:
        per_key = (
            per_pair.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.sum("n").cast("bigint").alias("line_count"), F.sum("a").cast("decimal(38,2)").alias("sales_amt"))
        )
        known = dim.select(key).where(F.col(key).isNotNull()).distinct()
        return per_key.join(known, key, "left_anti").select(
            F.lit(kind).alias("key_type"), F.col(key).alias("key_value"), "line_count", "sales_amt"
        )

    return orphans("store", "store_key", stores).unionByName(orphans("product", "prod_key", products))


def out_of_calendar_sales(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales dates the calendar lacks, with their position relative to it."""
    per_day = sales.groupBy("trans_dt").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("sales_amt").cast("decimal(38,2)").alias("sales_amt")
    )
    dates = calendar.select(F.col("cal_dt").alias("trans_dt")).where(F.col("trans_dt").isNotNull()).distinct()
    first = calendar.select(F.min("cal_dt")).scalar()
    last = calendar.select(F.max("cal_dt")).scalar()
    position = (
        F.when(F.col("trans_dt").isNull(), "null")
        .when(F.col("trans_dt") < first, "before")
        .when(F.col("trans_dt") > last, "after")
        .otherwise("gap")
    )
    return per_day.join(dates, "trans_dt", "left_anti").select("trans_dt", "line_count", "sales_amt", position.alias("position"))


def inventory_key_conflicts(inventory: DataFrame) -> DataFrame:
    """Keys with several snapshot rows; conflicting when those rows differ.

    The last of a key's ordered rows tells their number and how many are distinct, so
    no task holds more than the rows it sorts, which can go to disk.
    """
    ordered = Window.partitionBy(*KEY).orderBy(*[c for c in INVENTORY_COLUMNS if c not in KEY])
    rows = inventory.where(all_not_null(*KEY)).select(
        *KEY,
        F.row_number().over(ordered).cast("bigint").alias("total_rows"),
        F.dense_rank().over(ordered).cast("bigint").alias("distinct_rows"),
        F.lead(F.lit(True), 1, False).over(ordered).alias("_more"),
    )
    return rows.where(~F.col("_more") & (F.col("total_rows") >= 2)).select(
        *KEY, "total_rows", "distinct_rows", (F.col("distinct_rows") > 1).alias("conflicting")
    )


def sales_amount_consistency(sales: DataFrame) -> DataFrame:
    """Lines whose amount or margin does not add up, per rule and store."""
    amount_diff = F.abs(F.col("sales_qty") * F.col("sales_price") - F.col("discount") - F.col("sales_amt"))
    margin_diff = F.abs(F.col("sales_amt") - F.col("sales_cost") - F.col("sales_mgrn"))
    tol = F.lit(0.01).cast("decimal(38,2)")
    checks = F.array(
        F.when(amount_diff > tol, F.struct(F.lit("amount").alias("rule"), amount_diff.cast("decimal(38,4)").alias("diff"))),
        F.when(margin_diff > tol, F.struct(F.lit("margin").alias("rule"), margin_diff.cast("decimal(38,4)").alias("diff"))),
    )
    broken = sales.select("store_key", F.explode(F.filter(checks, lambda v: v.isNotNull())).alias("v"))
    return broken.groupBy(F.col("v.rule").alias("rule"), "store_key").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("v.diff").cast("decimal(38,4)").alias("amount_diff")
    )
