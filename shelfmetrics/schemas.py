"""Declared schemas of the five retail source tables.

Column order is the CSV column order of the daily snapshot files. Money and
quantities are ``decimal(38,2)`` so that sums are exact and independent of
partition order; keys are ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(38, 2)

SALES = T.StructType([
    T.StructField("trans_id", T.LongType()),
    T.StructField("prod_key", T.LongType()),
    T.StructField("store_key", T.LongType()),
    T.StructField("trans_dt", T.DateType()),
    T.StructField("trans_time", T.IntegerType()),
    T.StructField("sales_qty", MONEY),
    T.StructField("sales_price", MONEY),
    T.StructField("sales_amt", MONEY),
    T.StructField("discount", MONEY),
    T.StructField("sales_cost", MONEY),
    T.StructField("sales_mgrn", MONEY),
    T.StructField("ship_cost", MONEY),
])

INVENTORY = T.StructType([
    T.StructField("cal_dt", T.DateType()),
    T.StructField("store_key", T.LongType()),
    T.StructField("prod_key", T.LongType()),
    T.StructField("inventory_on_hand_qty", MONEY),
    T.StructField("inventory_on_order_qty", MONEY),
    T.StructField("out_of_stock_flg", T.IntegerType()),
    T.StructField("waste_qty", MONEY),
    T.StructField("promotion_flg", T.BooleanType()),
    T.StructField("next_delivery_dt", T.DateType()),
])

STORE = T.StructType([
    T.StructField("store_key", T.LongType()),
    T.StructField("store_num", T.StringType()),
    T.StructField("store_desc", T.StringType()),
    T.StructField("addr", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("cntry_cd", T.StringType()),
    T.StructField("cntry_nm", T.StringType()),
    T.StructField("postal_zip_cd", T.StringType()),
    T.StructField("prov_state_desc", T.StringType()),
    T.StructField("prov_state_cd", T.StringType()),
    T.StructField("store_type_cd", T.StringType()),
    T.StructField("store_type_desc", T.StringType()),
    T.StructField("frnchs_flg", T.BooleanType()),
    T.StructField("store_size", T.DecimalType(19, 3)),
    T.StructField("market_key", T.IntegerType()),
    T.StructField("market_name", T.StringType()),
    T.StructField("submarket_key", T.IntegerType()),
    T.StructField("submarket_name", T.StringType()),
    T.StructField("latitude", T.DecimalType(19, 6)),
    T.StructField("longitude", T.DecimalType(19, 6)),
])

PRODUCT = T.StructType([
    T.StructField("prod_key", T.LongType()),
    T.StructField("prod_name", T.StringType()),
    T.StructField("vol", MONEY),
    T.StructField("wgt", MONEY),
    T.StructField("brand_name", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("status_code_name", T.StringType()),
    T.StructField("category_key", T.IntegerType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("subcategory_key", T.IntegerType()),
    T.StructField("subcategory_name", T.StringType()),
])

CALENDAR = T.StructType([
    T.StructField("cal_dt", T.DateType(), nullable=False),
    T.StructField("cal_type_desc", T.StringType()),
    T.StructField("day_of_wk_num", T.StringType()),
    T.StructField("day_of_wk_desc", T.StringType()),
    T.StructField("yr_num", T.IntegerType()),
    T.StructField("wk_num", T.IntegerType()),
    T.StructField("yr_wk_num", T.IntegerType()),
    T.StructField("mnth_num", T.IntegerType()),
    T.StructField("yr_mnth_num", T.IntegerType()),
    T.StructField("qtr_num", T.IntegerType()),
    T.StructField("yr_qtr_num", T.IntegerType()),
])

LANDING = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("modification_time", T.TimestampType()),
])

# Short snapshot names (as they appear in file names) -> declared schema.
SNAPSHOT_SCHEMAS: dict[str, T.StructType] = {
    "calendar": CALENDAR,
    "inventory": INVENTORY,
    "product": PRODUCT,
    "sales": SALES,
    "store": STORE,
}

# Short snapshot names in the order a batch lists them.
SNAPSHOT_TABLES: tuple[str, ...] = ("calendar", "inventory", "product", "sales", "store")

# Parquet table names of the source system, keyed by short snapshot name.
SOURCE_TABLES: dict[str, str] = {
    "calendar": "calendar_days",
    "inventory": "inventory_snap",
    "product": "products",
    "sales": "sales_txn",
    "store": "stores",
}

# Declared varchar(n) limits of the source database, by short table name.
STRING_LIMITS: dict[str, dict[str, int]] = {
    "store": {
        "store_num": 30,
        "store_desc": 150,
        "addr": 500,
        "city": 50,
        "region": 100,
        "cntry_cd": 30,
        "cntry_nm": 150,
        "postal_zip_cd": 10,
        "prov_state_desc": 30,
        "prov_state_cd": 30,
        "store_type_cd": 30,
        "store_type_desc": 150,
        "market_name": 150,
        "submarket_name": 150,
    },
    "calendar": {
        "cal_type_desc": 20,
        "day_of_wk_num": 30,
    },
}

# Columns declared NOT NULL, by short table name.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "calendar": ("cal_dt",),
}

# Business key of each table, used when reporting rule violations.
ROW_KEYS: dict[str, str] = {
    "store": "store_key",
    "calendar": "cal_dt",
    "product": "prod_key",
    "inventory": "cal_dt",
    "sales": "trans_id",
}

KEY = ["cal_dt", "store_key", "prod_key"]
