"""Hand-made cases of rows and files that once gave wrong results. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from shelfmetrics import queries as Q
from shelfmetrics.operators import approx, models, reports
from shelfmetrics.operators.calendar import calendar_integrity
from shelfmetrics.plans import load
from shelfmetrics.schemas import SALES
from shelfmetrics.session import work_dir
from shelfmetrics.sources import tables as T
from shelfmetrics.streaming import arrival_refresh


def arrivals_streamed(spark, path):
    """What the arrival stream makes of the landing files below ``path``."""
    root = work_dir(spark, "arrivals")
    arrival_refresh.run(spark, T.stream_source(spark, path, T.LANDING), f"{root}/completions", f"{root}/checkpoint")
    return arrival_refresh.refresh_history(spark, f"{root}/completions")


@pytest.mark.parametrize("query, table", [("streaming_daily_store_sales", T.SALES), ("streaming_stockout_alerts", T.INVENTORY), ("arrival_triggered_refresh", T.LANDING)])
def test_streams_read_a_folder_of_parts_like_a_single_file(spark, tiny, query, table):
    folder = work_dir(spark, "parts")
    T.read_table(spark, tiny, table).repartition(3).write.parquet(f"{folder}/{table}.parquet")
    run = arrivals_streamed if query == "arrival_triggered_refresh" else getattr(Q, query)
    single, parts = (sorted(map(str, run(spark, path).collect())) for path in (tiny, folder))
    assert single and parts == single


def test_a_table_created_again_is_empty(spark):
    root = work_dir(spark, "again")
    name = load.create_table(spark, "calendar", root, prefix="again_")
    spark.sql(f"INSERT INTO {name} SELECT DATE '2023-01-01', 'RETAIL', '1', 'Sunday', 2023, 1, 202301, 1, 202301, 1, 20231")
    assert spark.table(name).count() == 1
    assert spark.table(load.create_table(spark, "calendar", root, prefix="again_")).count() == 0


def line(trans_id, store, price, qty=1, day=1, prod=7):
    price, qty = Decimal(price), Decimal(qty)
    return (trans_id, prod, store, dt.date(2023, 1, day), 1200, qty, price, qty * price, None, None, None, None)


def test_equal_mean_prices_count_once(spark):
    rows = [line(i, i, "0.10", "3") for i in range(20)] + [line(100 + i, i, "0.10", q, day=2) for i in range(20) for q in ("0.7", "0.1", "2.3")]
    same = spark.createDataFrame(rows, SALES)
    assert models.price_elasticity(same).count() == 0
    two = spark.createDataFrame(rows + [line(500, 99, "0.20")], SALES)
    assert [r["distinct_prices"] for r in models.price_elasticity(two).collect()] == [2]


def test_lines_without_a_transaction_are_no_basket(spark):
    df = spark.createDataFrame([line(1, 5, "2.00"), line(None, 5, "9.00")], SALES)
    assert [(r["baskets"], r["p99"]) for r in approx.approx_basket_value_quantiles(df).collect()] == [(1, 2.0)]


def test_a_repeated_bad_calendar_row_is_reported_once(spark, tiny):
    calendar = T.calendar(spark, tiny)
    bad = calendar.limit(1).selectExpr(*[f"{c} + 1 AS {c}" if c == "yr_mnth_num" else c for c in calendar.columns])
    found = calendar_integrity(bad.unionByName(bad)).where("check = 'bad_derived'")
    assert found.count() == 1


def test_rollup_gives_totals_of_countries(spark):
    weekly = spark.createDataFrame([(202301, k, Decimal(k), Decimal(1), Decimal(0)) for k in (1, 2, 4)], "yr_wk_num int, store_key long, total_sales_amt decimal(38,2), total_sales_qty decimal(38,2), no_stock_impact decimal(38,2)")
    stores = spark.createDataFrame([(1, "North", "CA"), (2, "South", "CA"), (4, "North", "US")], "store_key long, region string, cntry_cd string")
    got = {(r["level"], r["cntry_cd"], r["region"]): int(r["total_sales_amt"]) for r in reports.weekly_region_rollup(weekly, stores).where("level in ('country', 'region')").collect()}
    assert got == {("country", "CA", None): 3, ("country", "US", None): 4, ("region", "CA", "North"): 1, ("region", "CA", "South"): 2, ("region", "US", "North"): 4}


def test_cover_of_a_new_item_uses_the_days_it_had(spark):
    rows = [(dt.date(2023, 1, d), 1, 2, dt.date(2023, 1, d), Decimal(12), Decimal(3)) for d in (1, 2)]
    fact = spark.createDataFrame(rows, "cal_dt date, store_key long, prod_key long, snapshot_dt date, stock_on_hand_qty decimal(38,2), sales_qty decimal(38,2)")
    assert [r["cover_days"] for r in reports.stock_cover_days(fact).collect()] == [4.0, 4.0]
