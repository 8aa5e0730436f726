"""Business reports over sales, stock, dimensions and the weekly fact.

Every report pre-aggregates its fact rows on the finest key it needs before
joining a dimension, so joins see reduced rows, and then aggregates again on
the report's grain. Dimension rows are de-duplicated whole first: identical
rows count once, while a key with differing rows matches once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmetrics.functions.columns import all_not_null, business_year, ratio
from shelfmetrics.operators.daily import unique_snapshots
from shelfmetrics.operators.ordered import dense_rank_within, running_totals
from shelfmetrics.session import materialize

PAIR = ["store_key", "prod_key"]


def calendar_days(calendar: DataFrame, *attrs: str) -> DataFrame:
    """Distinct calendar dates with the requested attributes (a small table)."""
    return calendar.where(F.col("cal_dt").isNotNull()).select("cal_dt", *attrs).distinct()


def sales_on_calendar(sales: DataFrame, calendar: DataFrame, *attrs: str, keys: tuple[str, ...] = ("store_key", "prod_key")) -> DataFrame:
    """Sales lines with non-NULL keys on calendar dates, with calendar attributes."""
    days = calendar_days(calendar, *attrs).withColumnRenamed("cal_dt", "trans_dt")
    return sales.where(all_not_null(*keys)).join(days, "trans_dt")


def product_rows(products: DataFrame, *attrs: str) -> DataFrame:
    return products.distinct().select("prod_key", *attrs)


def store_rows(stores: DataFrame, *attrs: str) -> DataFrame:
    return stores.distinct().select("store_key", *attrs)


def _sum(c: str, dtype: str = "decimal(38,2)"):
    return F.sum(c).cast(dtype)


def waste_by_category_month(inventory: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Units written off per product category and calendar month."""
    snaps = inventory.where(all_not_null("cal_dt", "store_key", "prod_key")).distinct()
    monthly = (
        snaps.join(calendar_days(calendar, "yr_mnth_num"), "cal_dt")
        .groupBy("yr_mnth_num", "prod_key")
        .agg(_sum("waste_qty").alias("w"), F.count_if(F.col("waste_qty") > 0).alias("d"))
    )
    return (
        monthly.join(product_rows(products, "category_key"), "prod_key", "left")
        .groupBy("yr_mnth_num", "category_key")
        .agg(_sum("w").alias("waste_qty"), F.sum("d").cast("bigint").alias("waste_days"))
    )


def margin_by_brand(sales: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue, cost and margin rate per brand and business year."""
    per_prod = (
        sales_on_calendar(sales, calendar, "yr_wk_num")
        .groupBy(business_year("yr_wk_num").alias("business_year"), "prod_key")
        .agg(_sum("sales_amt").alias("a"), _sum("sales_cost").alias("c"))
    )
    agg = (
        per_prod.join(product_rows(products, "brand_name"), "prod_key", "left")
        .groupBy("business_year", "brand_name")
        .agg(_sum("a").alias("sales_amt"), _sum("c").alias("sales_cost"))
    )
    margin = (F.col("sales_amt") - F.col("sales_cost")).cast("decimal(38,2)")
    return agg.select(
        "business_year", "brand_name", "sales_amt", "sales_cost", margin.alias("margin_amt"),
        F.try_divide(margin.cast("double"), F.col("sales_amt").cast("double")).alias("margin_pct"),
    )


def discount_depth_by_category(sales: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """How often and how deeply each category is discounted, per calendar quarter."""
    both = F.col("sales_amt").isNotNull() & F.col("discount").isNotNull()
    per_prod = (
        sales_on_calendar(sales, calendar, "yr_qtr_num")
        .where(F.col("sales_qty") > 0)
        .groupBy("yr_qtr_num", "prod_key")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("discount") > 0).alias("dn"),
            _sum("discount").alias("da"),
            F.sum(F.when(both, F.col("sales_amt") + F.col("discount"))).cast("decimal(38,2)").alias("ga"),
        )
    )
    agg = (
        per_prod.join(product_rows(products, "category_key"), "prod_key", "left")
        .groupBy("yr_qtr_num", "category_key")
        .agg(
            F.sum("n").cast("bigint").alias("line_count"),
            F.sum("dn").cast("bigint").alias("discounted_lines"),
            _sum("da").alias("discount_amt"),
            _sum("ga").alias("gross_amt"),
        )
    )
    return agg.select("*", ratio("discount_amt", "gross_amt").alias("discount_rate"))


def return_rate_by_store(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Share of units returned per store and calendar month."""
    qty = F.col("sales_qty")
    agg = (
        sales_on_calendar(sales, calendar, "yr_mnth_num", keys=("store_key",))
        .groupBy("yr_mnth_num", "store_key")
        .agg(
            F.coalesce(F.sum(F.when(qty > 0, qty)), F.lit(0)).cast("decimal(38,2)").alias("sold_qty"),
            F.coalesce(-F.sum(F.when(qty < 0, qty)), F.lit(0)).cast("decimal(38,2)").alias("returned_qty"),
        )
    )
    return agg.select("*", ratio("returned_qty", "sold_qty").alias("return_rate"))


def basket_size_by_store_day(sales: DataFrame) -> DataFrame:
    """Transactions, lines, units and value per basket for each store and day."""
    agg = (
        sales.where(all_not_null("store_key", "trans_dt"))
        .groupBy("store_key", "trans_dt")
        .agg(
            F.count_distinct("trans_id").alias("transactions"),
            F.count(F.lit(1)).alias("lines"),
            _sum("sales_qty").alias("units"),
            _sum("sales_amt").alias("revenue"),
        )
    )
    return agg.select(
        "*", ratio("lines", "transactions").alias("avg_lines_per_basket"), ratio("revenue", "transactions").alias("avg_basket_value")
    )


def hourly_sales_profile(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue and traffic by store, weekday and hour of day."""
    return (
        sales_on_calendar(sales, calendar, "day_of_wk_num", keys=("store_key", "trans_time"))
        .groupBy("store_key", "day_of_wk_num", F.floor(F.col("trans_time") / 100).cast("int").alias("hour"))
        .agg(
            F.count_distinct("trans_id").alias("transactions"),
            F.count(F.lit(1)).alias("lines"),
            _sum("sales_amt").alias("revenue"),
        )
    )


def monthly_store_sales(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Calendar-month sales per store."""
    agg = (
        sales_on_calendar(sales, calendar, "yr_mnth_num")
        .groupBy("yr_mnth_num", "store_key")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_distinct("trans_id").alias("transaction_count"),
            _sum("sales_qty").alias("sales_qty"),
            _sum("sales_amt").alias("sales_amt"),
            _sum("sales_cost").alias("sales_cost"),
        )
    )
    return agg.select("*", (F.col("sales_amt") - F.col("sales_cost")).cast("decimal(38,2)").alias("margin_amt"))


def quarterly_country_sales_rollup(sales: DataFrame, calendar: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue by country and quarter with country subtotals and a grand total."""
    per_store = (
        sales_on_calendar(sales, calendar, "yr_qtr_num")
        .groupBy("store_key", "yr_qtr_num")
        .agg(F.count(F.lit(1)).alias("n"), _sum("sales_amt").alias("a"))
    )
    joined = per_store.join(store_rows(stores, "cntry_cd"), "store_key", "left")
    rolled = joined.rollup("cntry_cd", "yr_qtr_num").agg(
        F.sum("n").cast("bigint").alias("line_count"), _sum("a").alias("sales_amt"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "country_quarter").when(F.col("_gid") == 1, "country").otherwise("total")
    return rolled.select(level.alias("level"), "cntry_cd", "yr_qtr_num", "line_count", "sales_amt")


def daily_store_stock_position(daily_inventory: DataFrame) -> DataFrame:
    """Each store's daily stock position across the items it tracks."""
    agg = daily_inventory.groupBy("store_key", "cal_dt").agg(
        F.count(F.lit(1)).alias("items"),
        _sum("stock_on_hand_qty").alias("on_hand_qty"),
        _sum("ordered_stock_qty").alias("on_order_qty"),
        F.count_if(F.col("out_of_stock_flg") == 1).alias("out_items"),
    )
    return agg.select("*", ratio("out_items", "items").alias("out_share"))


def promotion_uplift(daily_fact: DataFrame, inventory: DataFrame) -> DataFrame:
    """Mean daily units on promotion days against other days, per product."""
    flags = inventory.where(all_not_null("cal_dt", "store_key", "prod_key")).select(
        "cal_dt", "store_key", "prod_key", "promotion_flg"
    ).distinct()
    days = daily_fact.where(F.col("snapshot_dt").isNotNull()).join(flags, ["cal_dt", "store_key", "prod_key"]).where(
        F.col("promotion_flg").isNotNull()
    )
    units = F.col("sales_qty").cast("double")
    agg = days.groupBy("prod_key").agg(
        F.count_if(F.col("promotion_flg")).alias("promo_days"),
        F.count_if(~F.col("promotion_flg")).alias("base_days"),
        F.avg(F.when(F.col("promotion_flg"), units)).alias("promo_avg_units"),
        F.avg(F.when(~F.col("promotion_flg"), units)).alias("base_avg_units"),
    )
    return agg.select("*", (F.try_divide(F.col("promo_avg_units"), F.col("base_avg_units")) - 1).alias("uplift"))


def inventory_turnover(daily_fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Yearly units sold over average stock held, per store and product."""
    agg = (
        daily_fact.join(calendar_days(calendar, "yr_wk_num"), "cal_dt")
        .groupBy(business_year("yr_wk_num").alias("business_year"), "store_key", "prod_key")
        .agg(
            _sum("sales_qty").alias("units_sold"),
            F.avg(F.col("stock_on_hand_qty").cast("double")).alias("avg_stock"),
            F.count("stock_on_hand_qty").alias("snapshot_days"),
        )
        .where(F.col("snapshot_days") > 0)
    )
    return agg.select("*", ratio("units_sold", "avg_stock").alias("turnover"))


def abc_product_classification(sales: DataFrame, calendar: DataFrame, a_share: float = 0.80, b_share: float = 0.95) -> DataFrame:
    """Pareto classes by cumulative share of chain revenue."""
    revenue = (
        sales_on_calendar(sales, calendar, keys=("prod_key",))
        .groupBy("prod_key")
        .agg(_sum("sales_amt").alias("revenue"))
    )
    positive = revenue.where(F.col("revenue") > 0)
    ranked = running_totals(positive, [], [F.col("revenue").desc(), F.col("prod_key").asc()], {"cum": F.col("revenue")})
    share = (F.col("cum").cast("double") / F.col("cum_total").cast("double"))
    cls = F.when(share <= a_share, "A").when(share <= b_share, "B").otherwise("C")
    top = ranked.select("prod_key", "revenue", share.alias("cum_share"), cls.alias("abc_class"))
    rest = revenue.where(~F.coalesce(F.col("revenue") > 0, F.lit(False))).select(
        "prod_key", "revenue", F.lit(None).cast("double").alias("cum_share"), F.lit("C").alias("abc_class")
    )
    products_sold = sales.select("prod_key").where(F.col("prod_key").isNotNull()).distinct()
    unsold = products_sold.join(revenue.select("prod_key"), "prod_key", "left_anti").select(
        "prod_key", F.lit(None).cast("decimal(38,2)").alias("revenue"), F.lit(None).cast("double").alias("cum_share"), F.lit("C").alias("abc_class")
    )
    return top.unionByName(rest).unionByName(unsold)


# Reports over the weekly fact.

def sell_through_rate(weekly: DataFrame) -> DataFrame:
    q, s = F.col("total_sales_qty"), F.col("eow_stock_on_hand_qty")
    return weekly.where(s.isNotNull()).select(
        "yr_wk_num", "store_key", "prod_key", "total_sales_qty", "eow_stock_on_hand_qty", ratio(q, q + s).alias("sell_through")
    )


def weekly_sales_by_market(weekly: DataFrame, stores: DataFrame) -> DataFrame:
    """Weekly fact rolled up to market, ratios recomputed from summed parts."""
    per_store = weekly.groupBy("yr_wk_num", "store_key").agg(
        F.count(F.lit(1)).alias("n"),
        _sum("total_sales_qty").alias("q"),
        _sum("total_sales_amt").alias("a"),
        _sum("total_cost_amt").alias("c"),
        _sum("no_stock_impact").alias("i"),
        F.sum("no_stock_instances").cast("bigint").alias("o"),
    )
    agg = (
        per_store.join(store_rows(stores, "market_key", "market_name"), "store_key", "left")
        .groupBy("yr_wk_num", "market_key", "market_name")
        .agg(
            F.sum("n").cast("bigint").alias("item_count"),
            _sum("q").alias("total_sales_qty"),
            _sum("a").alias("total_sales_amt"),
            _sum("c").alias("total_cost_amt"),
            _sum("i").alias("no_stock_impact"),
            F.sum("o").cast("bigint").alias("no_stock_instances"),
        )
    )
    return agg.select(
        "*",
        ratio("total_sales_amt", "total_sales_qty").alias("avg_sales_price"),
        ratio("no_stock_instances", F.col("item_count") * 7).alias("out_of_stock_pct"),
    )


def weekly_category_sales(weekly: DataFrame, products: DataFrame) -> DataFrame:
    """Weekly units, revenue, margin and closing stock per category and subcategory."""
    per_prod = weekly.groupBy("yr_wk_num", "prod_key").agg(
        _sum("total_sales_qty").alias("q"),
        _sum("total_sales_amt").alias("a"),
        _sum("total_cost_amt").alias("c"),
        _sum("eow_stock_on_hand_qty").alias("s"),
    )
    dims = ["category_key", "category_name", "subcategory_key", "subcategory_name"]
    agg = (
        per_prod.join(product_rows(products, *dims), "prod_key", "left")
        .groupBy("yr_wk_num", *dims)
        .agg(
            _sum("q").alias("total_sales_qty"),
            _sum("a").alias("total_sales_amt"),
            _sum("c").alias("total_cost_amt"),
            _sum("s").alias("eow_stock_on_hand_qty"),
        )
    )
    return agg.select(
        "yr_wk_num", *dims, "total_sales_qty", "total_sales_amt", "total_cost_amt",
        (F.col("total_sales_amt") - F.col("total_cost_amt")).cast("decimal(38,2)").alias("margin_amt"),
        "eow_stock_on_hand_qty",
    )


def top_products_per_store_week(weekly: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by revenue in each store and week.

    The rank filter lets Spark keep only the top rows of each group in every
    task before the shuffle (window group limit).
    """
    w = Window.partitionBy("yr_wk_num", "store_key").orderBy(F.col("total_sales_amt").desc(), F.col("prod_key").asc())
    return (
        weekly.where(F.col("total_sales_amt") > 0)
        .select("yr_wk_num", "store_key", "prod_key", "total_sales_amt", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("yr_wk_num", "store_key", "rank", "prod_key", "total_sales_amt")
    )


def week_index(calendar: DataFrame) -> DataFrame:
    """Distinct business weeks numbered in order (a small table)."""
    weeks = calendar.select("yr_wk_num").where(F.col("yr_wk_num").isNotNull()).distinct()
    return weeks.select("yr_wk_num", F.row_number().over(Window.orderBy("yr_wk_num")).alias("wk_idx"))


def store_week_revenue(weekly: DataFrame) -> DataFrame:
    return weekly.groupBy("yr_wk_num", "store_key").agg(_sum("total_sales_amt").alias("revenue"))


def store_week_over_week_growth(weekly: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each store's weekly revenue against its revenue in the preceding calendar week."""
    idx = week_index(calendar)
    rev = store_week_revenue(weekly).join(idx, "yr_wk_num", "left")
    prev = rev.select("store_key", (F.col("wk_idx") + 1).alias("wk_idx"), F.col("revenue").alias("prev_revenue"))
    out = rev.join(prev, ["store_key", "wk_idx"], "left")
    return out.select(
        "yr_wk_num", "store_key", "revenue", "prev_revenue",
        (F.try_divide(F.col("revenue").cast("double"), F.col("prev_revenue").cast("double")) - 1).alias("growth"),
    )


def product_moving_average_units(weekly: DataFrame, calendar: DataFrame, span: int = 4) -> DataFrame:
    """Chain-wide weekly units per product with a trailing moving average."""
    idx = week_index(calendar)
    last_idx = idx.select(F.max("wk_idx")).scalar()
    units = weekly.groupBy("yr_wk_num", "prod_key").agg(_sum("total_sales_qty").alias("units")).join(idx, "yr_wk_num")
    first = units.groupBy("prod_key").agg(F.min("wk_idx").alias("first_idx"))
    grid = first.select("prod_key", F.explode(F.sequence("first_idx", last_idx)).alias("wk_idx"))
    dense = (
        grid.join(units.select("prod_key", "wk_idx", "units"), ["prod_key", "wk_idx"], "left")
        .join(idx, "wk_idx")
        .select("prod_key", "yr_wk_num", "wk_idx", F.coalesce("units", F.lit(0)).cast("decimal(38,2)").alias("units"))
    )
    w = Window.partitionBy("prod_key").orderBy("wk_idx").rowsBetween(-(span - 1), Window.currentRow)
    return dense.select("prod_key", "yr_wk_num", "units", F.avg(F.col("units").cast("double")).over(w).alias("ma4_units"))


def year_to_date_sales(weekly: DataFrame) -> DataFrame:
    """Cumulative revenue per store through each week of its business year."""
    rev = store_week_revenue(weekly).withColumn("business_year", business_year("yr_wk_num"))
    w = Window.partitionBy("store_key", "business_year").orderBy("yr_wk_num").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rev.select(
        "store_key", "yr_wk_num", "business_year", "revenue", F.sum("revenue").over(w).cast("decimal(38,2)").alias("ytd_revenue")
    )


def stockout_lost_sales_ranking(weekly: DataFrame, top: int = 20) -> DataFrame:
    """The store-product pairs with the most revenue taken on out-of-stock days."""
    per_pair = weekly.groupBy(*PAIR).agg(
        _sum("no_stock_impact").alias("no_stock_impact"), F.sum("no_stock_instances").cast("bigint").alias("no_stock_instances")
    )
    order = [F.col("no_stock_impact").desc(), F.col("store_key").asc(), F.col("prod_key").asc()]
    best = per_pair.where(F.col("no_stock_impact") > 0).orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), *PAIR, "no_stock_impact", "no_stock_instances"
    )


def store_rank_within_market(weekly: DataFrame, stores: DataFrame) -> DataFrame:
    """Dense rank of stores by weekly revenue within their market.

    A market's stores grow with the chain, so ranks come from a
    range-partitioned sort of each week and market's distinct revenues
    rather than from one window task per market. Weekly revenue is never
    NULL (fact totals are 0 without sales).
    """
    rev = store_week_revenue(weekly).join(store_rows(stores, "market_key"), "store_key", "left")
    rev = materialize(rev.select("yr_wk_num", "market_key", "store_key", "revenue").distinct(), "store_revenue")  # read by the ranking and the join back
    ranked = dense_rank_within(rev, ["yr_wk_num", "market_key"], "revenue")
    return ranked.select("yr_wk_num", "market_key", "store_key", "revenue", "dense_rank")


def stock_cover_days(daily_fact: DataFrame, days: int = 28) -> DataFrame:
    """Days of stock cover on each snapshot day: stock over trailing mean daily units.

    The trailing mean covers the ``days`` calendar days ending on the day
    (days without sales count 0), or the days since the item's first row where
    those are fewer, through a date-range window per item.
    """
    day_no = F.unix_date("cal_dt")
    w = Window.partitionBy(*PAIR).orderBy(day_no).rangeBetween(-(days - 1), Window.currentRow)
    so_far = Window.partitionBy(*PAIR).orderBy(day_no).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    trailing = F.sum(F.coalesce(F.col("sales_qty"), F.lit(0)).cast("double")).over(w) / F.least(F.lit(days), day_no - F.min(day_no).over(so_far) + 1)
    out = daily_fact.select("cal_dt", *PAIR, "snapshot_dt", "stock_on_hand_qty", trailing.alias("avg_daily_units"))
    cover = F.when(F.col("avg_daily_units") > 0, F.col("stock_on_hand_qty").cast("double") / F.col("avg_daily_units"))
    return out.where(F.col("snapshot_dt").isNotNull()).select(
        "cal_dt", *PAIR, "stock_on_hand_qty", "avg_daily_units", cover.alias("cover_days")
    )


def weekly_region_rollup(weekly: DataFrame, stores: DataFrame) -> DataFrame:
    """Weekly revenue, units and out-of-stock revenue by country, its regions and their stores, with subtotals."""
    per_store = weekly.groupBy("yr_wk_num", "store_key").agg(
        _sum("total_sales_amt").alias("a"), _sum("total_sales_qty").alias("q"), _sum("no_stock_impact").alias("i")
    )
    joined = per_store.join(store_rows(stores, "region", "cntry_cd"), "store_key", "left")
    rolled = joined.rollup("yr_wk_num", "cntry_cd", "region", "store_key").agg(
        _sum("a").alias("total_sales_amt"), _sum("q").alias("total_sales_qty"), _sum("i").alias("no_stock_impact"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "store").when(F.col("_gid") == 1, "region").when(F.col("_gid") == 3, "country").otherwise("week")
    )
    return rolled.where(F.col("_gid") < 15).select(
        level.alias("level"), "yr_wk_num", "region", "cntry_cd", "store_key", "total_sales_amt", "total_sales_qty", "no_stock_impact"
    )


def category_share_of_store_week(weekly: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's share of a store's weekly revenue.

    Revenue is first summed per store, week and category, so the share's
    denominator is a sum over a store-week's categories only.
    """
    per_cat = (
        weekly.join(product_rows(products, "category_key", "category_name"), "prod_key", "left")
        .groupBy("yr_wk_num", "store_key", "category_key", "category_name")
        .agg(_sum("total_sales_amt").alias("revenue"))
    )
    store_week = Window.partitionBy("yr_wk_num", "store_key")
    total = F.sum("revenue").over(store_week)
    return per_cat.select(
        "yr_wk_num", "store_key", "category_key", "category_name", "revenue",
        F.try_divide(F.col("revenue").cast("double"), total.cast("double")).alias("revenue_share"),
    )


def promotion_stockout_risk(inventory: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Out-of-stock rates on promotion days against other days, per category and month.

    Snapshots are de-duplicated by the staging rule (conflicting rows stop
    the job), pre-aggregated per product and month, then joined to products.
    """
    snaps = unique_snapshots(inventory).where(F.col("promotion_flg").isNotNull() & F.col("out_of_stock_flg").isNotNull())
    out = F.col("out_of_stock_flg") != 0
    promo = F.col("promotion_flg")
    per_prod = (
        snaps.join(calendar_days(calendar, "yr_mnth_num"), "cal_dt")
        .groupBy("yr_mnth_num", "prod_key")
        .agg(
            F.count_if(promo).alias("pd"), F.count_if(promo & out).alias("po"),
            F.count_if(~promo).alias("bd"), F.count_if(~promo & out).alias("bo"),
        )
    )
    agg = (
        per_prod.join(product_rows(products, "category_key"), "prod_key", "left")
        .groupBy("yr_mnth_num", "category_key")
        .agg(*[F.sum(c).cast("bigint").alias(n) for c, n in (("pd", "promo_days"), ("po", "promo_out_days"), ("bd", "base_days"), ("bo", "base_out_days"))])
    )
    return agg.select(
        "yr_mnth_num", "category_key", "promo_days", "promo_out_days", ratio("promo_out_days", "promo_days").alias("promo_out_rate"),
        "base_days", "base_out_days", ratio("base_out_days", "base_days").alias("base_out_rate"),
    )
