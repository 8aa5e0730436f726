"""Accounting for source rows: what the weekly fact publishes, leaves out, or gets too late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmetrics.functions.columns import all_not_null
from shelfmetrics.operators.calendar import week_end_dates
from shelfmetrics.operators.daily import snapshot_groups
from shelfmetrics.schemas import KEY

QTY = "decimal(38,2)"


def late_sales_lines(sales: DataFrame, postings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales lines posted after the last day of their week, with ``posted_dt`` and ``yr_wk_num``.

    The batch of a week's last day publishes it, so these lines change a
    published week. A date listed under several weeks counts in each.
    """
    days = calendar.where(all_not_null("cal_dt", "yr_wk_num")).select(F.col("cal_dt").alias("trans_dt"), "yr_wk_num").distinct()
    weeks = days.join(week_end_dates(calendar).select("yr_wk_num", "week_end_dt"), "yr_wk_num")
    posted = postings.where(F.col("posted_dt").isNotNull()).select("trans_id", "posted_dt").hint("shuffle_hash")
    late = sales.join(weeks, "trans_dt").join(posted, "trans_id").where(F.col("posted_dt") > F.col("week_end_dt"))
    return late.select("posted_dt", "yr_wk_num", *sales.columns)


def late_sales_by_week(late: DataFrame) -> DataFrame:
    """Late lines per posting day and week, and the weekly fact's rows that they change."""
    per_item = late.groupBy("posted_dt", "yr_wk_num", "store_key", "prod_key").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales_qty").alias("qty"), F.sum("sales_amt").alias("amt")
    )
    return per_item.groupBy("posted_dt", "yr_wk_num").agg(
        F.sum("lines").alias("line_count"),
        F.count_if(all_not_null("store_key", "prod_key")).alias("fact_rows"),
        F.sum("qty").cast(QTY).alias("sales_qty"),
        F.sum("amt").cast(QTY).alias("sales_amt"),
    )


def source_outcomes(sales: DataFrame, inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rows of each source per outcome: published, or the first reason why not.

    Sales are reduced to days before they meet the calendar, snapshots to one
    row per day, store and product.
    """
    days = calendar.groupBy("cal_dt").agg(F.count(F.lit(1)).alias("listed"), F.count("yr_wk_num").alias("weeks"))

    def outcome(keyed: Column, otherwise: Column) -> Column:
        return (
            F.when(~keyed, "null_key")
            .when(F.coalesce("weeks", F.lit(0)) == 0, "off_calendar")
            .when(F.col("listed") > 1, "repeated_date")
            .otherwise(otherwise)
        )

    lines = sales.groupBy(F.col("trans_dt").alias("cal_dt"), all_not_null("trans_dt", "store_key", "prod_key").alias("keyed")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("sales_qty").alias("qty"), F.sum("sales_amt").alias("amt")
    )
    sold = lines.join(days, "cal_dt", "left").select(
        F.lit("sales_txn").alias("source_table"), outcome(F.col("keyed"), F.lit("published")).alias("outcome"), "n", "qty", "amt"
    )

    groups = snapshot_groups(inventory).join(days, "cal_dt", "left")
    first = outcome(all_not_null(*KEY), F.when(F.col("differs"), "conflict").otherwise("published"))
    # Of identical snapshots one is published, the others are repeats.
    repeats = F.when(F.col("outcome") == "published", F.col("rows") - 1).otherwise(0)
    counted = groups.select(first.alias("outcome"), "rows").select("outcome", "rows", repeats.alias("repeats"))
    parts = F.array(
        F.struct("outcome", (F.col("rows") - F.col("repeats")).alias("n")), F.struct(F.lit("repeat").alias("outcome"), F.col("repeats").alias("n"))
    )
    none = F.lit(None).cast(QTY)
    stocked = counted.groupBy("outcome").agg(F.sum("rows").alias("rows"), F.sum("repeats").alias("repeats")).select(F.inline(parts)).where("n > 0").select(
        F.lit("inventory_snap").alias("source_table"), "outcome", "n", none.alias("qty"), none.alias("amt")
    )
    return sold.unionByName(stocked).groupBy("source_table", "outcome").agg(
        F.sum("n").alias("row_count"), F.sum("qty").cast(QTY).alias("sales_qty"), F.sum("amt").cast(QTY).alias("sales_amt")
    )
