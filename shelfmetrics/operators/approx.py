"""Sketch-based summaries and sampling for dashboards and exploration.

Distinct counts use HyperLogLog++ and quantiles Greenwald-Khanna summaries;
both merge partial sketches map-side, so a hot store never gathers its raw
rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmetrics.functions.columns import business_year
from shelfmetrics.operators.ordered import running_totals
from shelfmetrics.operators.reports import sales_on_calendar

# Relative standard deviation of the distinct-count sketch; 5% error is five sigma.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_products_per_store(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    return (
        sales_on_calendar(sales, calendar, "yr_wk_num")
        .groupBy("store_key", business_year("yr_wk_num").alias("business_year"))
        .agg(F.approx_count_distinct("prod_key", rsd=DISTINCT_RSD).alias("distinct_products"))
    )


def basket_values(sales: DataFrame) -> DataFrame:
    """One row per basket (trans_id within its store) with its summed value."""
    return (
        sales.where(F.col("store_key").isNotNull() & F.col("trans_id").isNotNull())
        .groupBy("store_key", "trans_id")
        .agg(F.sum("sales_amt").alias("value"))
        .where(F.col("value").isNotNull())
    )


def approx_basket_value_quantiles(sales: DataFrame) -> DataFrame:
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        basket_values(sales)
        .groupBy("store_key")
        .agg(F.count(F.lit(1)).alias("baskets"), q.alias("q"))
        .select("store_key", "baskets", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_top_products(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all sales lines.

    Per-product line counts are partial-aggregated map-side, so the exact
    count is as cheap as a sketch here and trivially within any error bound.
    """
    lines = sales.where(F.col("prod_key").isNotNull())
    total = lines.select(F.count(F.lit(1))).scalar()
    per_prod = lines.groupBy("prod_key").agg(F.count(F.lit(1)).alias("est_lines"))
    return per_prod.where(F.col("est_lines") >= F.lit(share) * total)


def stratified_sales_sample(sales: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Exactly ``ceil(fraction * n)`` random lines from each store's ``n`` lines.

    Every line draws a uniform random number; a stratum keeps its lines with
    the smallest draws. Only the narrow (store, draw, row id) triples are
    ranked, by a range-partitioned sort that spreads a store holding a large
    share of all lines over many tasks; the last kept draw of each store then
    filters the full lines in a single further scan.
    """
    cols = sales.columns
    drawn = sales.withColumn("_r", F.rand(seed)).withColumn("_id", F.monotonically_increasing_id())
    keys = drawn.select("store_key", "_r", "_id")
    ranked = running_totals(keys, ["store_key"], [F.col("_r").asc(), F.col("_id").asc()], {})
    kept = ranked.where(F.col("_pos") <= F.ceil(F.lit(fraction) * F.col("_group_rows")))
    last = kept.groupBy("store_key").agg(F.max(F.struct("_r", "_id")).alias("_last")).withColumnRenamed("store_key", "_store")
    joined = drawn.join(last, drawn["store_key"].eqNullSafe(last["_store"]))
    return joined.where(F.struct("_r", "_id") <= F.col("_last")).select(*cols)

