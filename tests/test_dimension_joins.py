"""Star joins and rollups on hand-made rows: repeats, differing rows, unmatched keys."""

import datetime as dt
from decimal import Decimal

from shelfmetrics.operators import dimensions as D
from shelfmetrics.operators import reports
from shelfmetrics.schemas import CALENDAR, PRODUCT, SALES, STORE

DAY = dt.date(2024, 1, 6)


def store(key, desc, country):
    return (key, "S", desc, "addr", "city", "R", country, "C", "1", "P", "p", "T", "t", True, Decimal("1.000"), 1, "M", 1, "SM", None, None)


def product(key, name):
    return (key, name, None, None, "B", 1, "a", 1, "Cat", 1, "Sub")


def calendar(spark):
    return spark.createDataFrame([(DAY, "RETAIL", "7", "Saturday", 2024, 1, 202401, 1, 202401, 1, 20241)], CALENDAR)


def fact(spark, rows):
    cols = "yr_wk_num int, cal_dt date, store_key bigint, prod_key bigint, total_sales_qty decimal(38,2), total_sales_amt decimal(38,2), eow_stock_on_hand_qty decimal(38,2)"
    return spark.createDataFrame(rows, cols)


def test_star_join_counts_identical_rows_once_and_differing_rows_per_row(spark):
    f = fact(spark, [(202401, DAY, 1, 10, Decimal(1), Decimal(5), None), (202401, DAY, 2, 10, Decimal(1), Decimal(5), None), (202401, DAY, 3, 99, Decimal(1), Decimal(5), None)])
    stores = spark.createDataFrame([store(1, "one", "CA"), store(1, "one", "CA"), store(2, "two", "US"), store(2, "two again", "US")], STORE)
    products = spark.createDataFrame([product(10, "a/b: c"), product(10, "a/b: c")], PRODUCT)
    out = D.with_dimensions(f, stores, products, calendar(spark)).collect()
    by_store = {}
    for r in out:
        by_store.setdefault(r["store_key"], []).append(r)
    assert len(by_store[1]) == 1 and by_store[1][0]["prod_name"] == "a/b: c" and by_store[1][0]["yr_num"] == 2024
    assert sorted(r["store_desc"] for r in by_store[2]) == ["two", "two again"]
    assert by_store[3][0]["store_desc"] is None and by_store[3][0]["prod_name"] is None


def test_rollup_tells_a_null_country_from_a_subtotal(spark):
    sale = lambda store_key, amt: (1, 10, store_key, DAY, 1200, Decimal(1), None, Decimal(amt), None, None, None, None)
    sales = spark.createDataFrame([sale(1, 10), sale(1, 5), sale(7, 2)], SALES)
    stores = spark.createDataFrame([store(1, "one", "CA")], STORE)
    rows = {(r["level"], r["cntry_cd"], r["yr_qtr_num"]): (r["line_count"], r["sales_amt"]) for r in reports.quarterly_country_sales_rollup(sales, calendar(spark), stores).collect()}
    assert rows == {
        ("country_quarter", "CA", 20241): (2, Decimal("15.00")),
        ("country_quarter", None, 20241): (1, Decimal("2.00")),
        ("country", "CA", None): (2, Decimal("15.00")),
        ("country", None, None): (1, Decimal("2.00")),
        ("total", None, None): (3, Decimal("17.00")),
    }
