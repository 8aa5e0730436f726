"""Store, product and calendar dimensions and the star join onto the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame

STORE_RENAMES = {"prov_state_desc": "prov_name", "prov_state_cd": "prov_code"}
STORE_DROPS = ("store_size", "frnchs_flg")

CALENDAR_RENAMES = {
    "yr_num": "year_num",
    "wk_num": "week_num",
    "mnth_num": "month_num",
    "yr_wk_num": "year_wk_num",
    "yr_mnth_num": "year_month_num",
}
CALENDAR_DROPS = ("day_of_wk_desc",)

PARTITION_COLUMNS = {
    "weekly_fact": "cal_dt",
    "store_dim": "cntry_cd",
    "product_dim": "prod_name",
    "calendar_dim": "week_num",
}


def store_dim(store: DataFrame) -> DataFrame:
    """Stores with the province columns renamed and size and franchise flag dropped."""
    return store.withColumnsRenamed(STORE_RENAMES).drop(*STORE_DROPS)


def product_dim(product: DataFrame) -> DataFrame:
    """Products with all columns unchanged."""
    return product.select(*product.columns)


def calendar_dim(calendar: DataFrame) -> DataFrame:
    """Calendar with year, week and month columns renamed and the day name dropped."""
    return calendar.withColumnsRenamed(CALENDAR_RENAMES).drop(*CALENDAR_DROPS)


def distinct_rows(dim: DataFrame) -> DataFrame:
    """Identical dimension rows count once; differing rows for one key stay."""
    return dim.distinct()


def with_dimensions(fact: DataFrame, stores: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Star join of the weekly fact with store, product and calendar attributes.

    Dimension rows are de-duplicated whole, then pruned to the attributes
    needed. Left joins keep unmatched facts with NULL attributes. The
    dimensions are far smaller than the fact, so Spark's size-based join
    selection broadcasts them; a catalogue too large for that falls back to a
    shuffle join whose skew on hot stores adaptive execution splits.
    """
    s = distinct_rows(stores).select("store_key", "store_desc", "region", "cntry_cd")
    p = distinct_rows(products).select("prod_key", "prod_name", "brand_name", "category_name")
    c = distinct_rows(calendar).select("cal_dt", "yr_num", "mnth_num")
    f = fact.select("yr_wk_num", "cal_dt", "store_key", "prod_key", "total_sales_qty", "total_sales_amt", "eow_stock_on_hand_qty")
    return (
        f.join(s, "store_key", "left")
        .join(p, "prod_key", "left")
        .join(c, "cal_dt", "left")
        .select(
            "yr_wk_num",
            "cal_dt",
            "store_key",
            "prod_key",
            "total_sales_qty",
            "total_sales_amt",
            "eow_stock_on_hand_qty",
            "store_desc",
            "region",
            "cntry_cd",
            "prod_name",
            "brand_name",
            "category_name",
            "yr_num",
            "mnth_num",
        )
    )
