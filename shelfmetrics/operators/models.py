"""Forecasting, risk scoring, elasticity and clustering on the retail facts.

Everything is fitted and scored with DataFrame aggregations or Spark ML, so
training data stays distributed; only model coefficients and a handful of
validation scores reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmetrics.functions.columns import all_not_null
from shelfmetrics.operators.reports import week_index

PAIR = ["store_key", "prod_key"]
HOLDOUT_WEEKS = 8
# Trailing-window lengths (weeks) tried by the forecaster's validation step.
FORECAST_WINDOWS = (4, 8, 13)


# Demand forecast.

def pair_week_units(weekly: DataFrame, calendar: DataFrame) -> DataFrame:
    idx = week_index(calendar)
    return weekly.join(idx, "yr_wk_num").groupBy(*PAIR, "wk_idx").agg(F.sum("total_sales_qty").cast("double").alias("units"))


def _median_forecast(units: DataFrame, origin: int, window: int) -> DataFrame:
    """Median of each pair's units over the ``window`` weeks before ``origin`` (0 without a row).

    Pairs are those with any row before ``origin``.
    """
    pairs = units.where(F.col("wk_idx") < origin).select(*PAIR).distinct()
    grid = pairs.select(*PAIR, F.explode(F.sequence(F.lit(origin - window), F.lit(origin - 1))).alias("wk_idx"))
    hist = grid.join(units, [*PAIR, "wk_idx"], "left").select(*PAIR, F.coalesce("units", F.lit(0.0)).alias("units"))
    return hist.groupBy(*PAIR).agg(F.median("units").alias("forecast_units"))


def _horizon(forecast: DataFrame, origin: int, weeks: int) -> DataFrame:
    return forecast.select(*PAIR, "forecast_units", F.explode(F.sequence(F.lit(origin), F.lit(origin + weeks - 1))).alias("wk_idx"))


def _abs_error(forecast_rows: DataFrame, units: DataFrame) -> DataFrame:
    return forecast_rows.join(units, [*PAIR, "wk_idx"], "left").select(
        F.abs(F.col("forecast_units") - F.coalesce("units", F.lit(0.0))).alias("err")
    )


def demand_forecast(weekly: DataFrame, calendar: DataFrame, weeks: int = HOLDOUT_WEEKS) -> DataFrame:
    """Weekly units per store and product for the calendar's last ``weeks`` weeks.

    The forecast is the median of the pair's recent weekly units, robust to
    promotion spikes and zero weeks. The window length is chosen on the
    ``weeks`` weeks just before the holdout, forecast from the history before
    them; only weeks before the holdout are ever used.
    """
    idx = week_index(calendar)
    last = idx.agg(F.max("wk_idx")).first()[0]
    origin = last - weeks + 1
    # Weekly units per pair are read by every validation run and the final
    # forecast: materialise them once (reliably, cutting the lineage).
    units = pair_week_units(weekly, calendar).where(F.col("wk_idx") < origin).checkpoint()
    val_origin = origin - weeks
    scores = {}
    for window in FORECAST_WINDOWS:
        rows = _horizon(_median_forecast(units, val_origin, window), val_origin, weeks)
        scores[window] = _abs_error(rows, units).agg(F.sum("err")).first()[0] or 0.0
    best = min(scores, key=lambda w: (scores[w], w))
    final = _horizon(_median_forecast(units, origin, best), origin, weeks)
    return final.join(idx, "wk_idx").select(*PAIR, "yr_wk_num", "forecast_units")


# Stock-out risk.

def risk_features(daily_inventory: DataFrame, daily_sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per snapshot day: stock, flag, days to the next delivery and units sold, all known on the day."""
    delivery = inventory.where(all_not_null("cal_dt", "store_key", "prod_key")).groupBy("cal_dt", *PAIR).agg(
        F.min("next_delivery_dt").alias("next_delivery_dt")
    )
    sold = daily_sales.select("cal_dt", *PAIR, F.col("sales_qty").cast("double").alias("units"))
    base = daily_inventory.join(delivery, ["cal_dt", *PAIR], "left").join(sold, ["cal_dt", *PAIR], "left")
    q = F.col("stock_on_hand_qty").cast("double")
    days_to_delivery = F.datediff("next_delivery_dt", "cal_dt").cast("double")
    return base.select(
        "cal_dt",
        *PAIR,
        F.log1p(F.greatest(F.coalesce(q, F.lit(0.0)), F.lit(0.0))).alias("log_stock"),
        (F.coalesce(q, F.lit(0.0)) <= 0).cast("double").alias("no_stock"),
        q.isNull().cast("double").alias("stock_unknown"),
        F.coalesce(F.col("out_of_stock_flg"), F.lit(0)).cast("double").alias("out_today"),
        F.log1p(F.greatest(F.coalesce(F.col("ordered_stock_qty").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_on_order"),
        F.coalesce(days_to_delivery, F.lit(0.0)).alias("days_to_delivery"),
        days_to_delivery.isNull().cast("double").alias("delivery_unknown"),
        F.log1p(F.greatest(F.coalesce(F.col("units"), F.lit(0.0)), F.lit(0.0))).alias("log_units"),
    )


RISK_FEATURES = ["log_stock", "no_stock", "stock_unknown", "out_today", "log_on_order", "days_to_delivery", "delivery_unknown", "log_units"]


def next_day_labels(daily_inventory: DataFrame) -> DataFrame:
    """The next day's out-of-stock flag of the same item, where that snapshot exists."""
    nxt = daily_inventory.where(F.col("out_of_stock_flg").isNotNull()).select(
        F.date_sub("cal_dt", 1).alias("cal_dt"), *PAIR, F.col("out_of_stock_flg").cast("double").alias("label")
    )
    return nxt


def stockout_risk(daily_inventory: DataFrame, daily_sales: DataFrame, inventory: DataFrame, calendar: DataFrame, weeks: int = HOLDOUT_WEEKS) -> DataFrame:
    """Probability that an item is out of stock the next day, by logistic regression.

    Trained on labelled days whose next day precedes the calendar's last
    ``weeks`` weeks; scored on labelled days inside them.
    """
    idx = week_index(calendar)
    last = idx.agg(F.max("wk_idx")).first()[0]
    recent_weeks = idx.where(F.col("wk_idx") > last - weeks).select("yr_wk_num")
    start = calendar.join(recent_weeks, "yr_wk_num", "left_semi").agg(F.min("cal_dt")).first()[0]
    data = risk_features(daily_inventory, daily_sales, inventory).join(next_day_labels(daily_inventory), ["cal_dt", *PAIR]).checkpoint()
    train = data.where(F.date_add("cal_dt", 1) < F.lit(start))
    score = data.where(F.col("cal_dt") >= F.lit(start)).join(
        calendar.select("cal_dt").distinct(), "cal_dt", "left_semi"
    )
    model = Pipeline(stages=[
        VectorAssembler(inputCols=RISK_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ]).fit(train)
    scored = model.transform(score)
    return scored.select("cal_dt", *PAIR, vector_to_array("probability")[1].alias("risk"))


# Price elasticity.

def price_elasticity(sales: DataFrame, min_observations: int = 30) -> DataFrame:
    """Least-squares slope of log units on log price over store-day observations."""
    obs = (
        sales.where(all_not_null("store_key", "prod_key", "trans_dt") & (F.col("sales_qty") > 0) & (F.col("sales_price") > 0))
        .groupBy("prod_key", "store_key", "trans_dt")
        .agg(F.sum("sales_qty").alias("units"), F.sum(F.col("sales_qty") * F.col("sales_price")).alias("revenue_at_price"))
        .select(
            "prod_key",
            F.col("units").cast("double").alias("units"),
            (F.col("revenue_at_price").cast("double") / F.col("units").cast("double")).alias("price"),
            # Equal prices must count once, so they are compared as decimals.
            (F.col("revenue_at_price").cast("decimal(18,4)") / F.col("units").cast("decimal(18,2)")).alias("exact_price"),
        )
    )
    per_prod = obs.groupBy("prod_key").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("exact_price").alias("distinct_prices"),
        F.regr_slope(F.log("units"), F.log("price")).alias("elasticity"),
    )
    return per_prod.where((F.col("observations") >= min_observations) & (F.col("distinct_prices") >= 2))


# Sales-profile clusters.

def product_sales_profiles(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each product's weekly units over the calendar as shares of its total (a fixed-length array)."""
    idx = week_index(calendar)
    n_weeks = idx.agg(F.max("wk_idx")).first()[0]
    days = calendar.select("cal_dt", "yr_wk_num").where(F.col("cal_dt").isNotNull()).distinct()
    weekly_units = (
        sales.where(F.col("prod_key").isNotNull())
        .join(days.withColumnRenamed("cal_dt", "trans_dt"), "trans_dt")
        .join(idx, "yr_wk_num")
        .groupBy("prod_key", "wk_idx")
        .agg(F.sum("sales_qty").cast("double").alias("units"))
    )
    totals = weekly_units.groupBy("prod_key").agg(
        F.sum("units").alias("total_units"),
        F.map_from_entries(F.collect_list(F.struct("wk_idx", "units"))).alias("by_week"),
    ).where(F.col("total_units") > 0)
    shape = F.transform(
        F.sequence(F.lit(1), F.lit(n_weeks)),
        lambda i: F.coalesce(F.element_at("by_week", i), F.lit(0.0)) / F.col("total_units"),
    )
    return totals.select("prod_key", "total_units", shape.alias("profile"))


def product_clusters(sales: DataFrame, calendar: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means clusters of products' normalised weekly sales shapes.

    Besides the cluster, each product gets its peak week, the share of its
    units sold in that week, and the coefficient of variation of its weekly
    shares; clusters of high variation are the seasonal sellers.
    """
    idx = week_index(calendar)
    prof = product_sales_profiles(sales, calendar)
    n = F.size("profile").cast("double")
    mean = F.aggregate("profile", F.lit(0.0), lambda acc, x: acc + x) / n
    feats = prof.select(
        "prod_key",
        "total_units",
        "profile",
        array_to_vector(F.col("profile")).alias("features"),
        F.array_max("profile").alias("peak_share"),
        (F.array_position("profile", F.array_max("profile"))).cast("int").alias("peak_idx"),
    )
    feats = feats.select(
        "*",
        F.sqrt(F.aggregate("profile", F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)) / n).alias("_sd"),
        mean.alias("_mean"),
    )
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(feats)
    out = model.transform(feats).join(idx.withColumnRenamed("wk_idx", "peak_idx"), "peak_idx", "left")
    return out.select(
        "prod_key",
        F.col("cluster").cast("int").alias("cluster"),
        "total_units",
        F.col("yr_wk_num").alias("peak_yr_wk_num"),
        "peak_share",
        (F.col("_sd") / F.col("_mean")).alias("weekly_cv"),
    )
