"""Order proposals, the stock ledger, late sales and configured runs on hand-made rows."""

import datetime as dt
from decimal import Decimal

import pytest

from shelfmetrics import queries as Q
from shelfmetrics.operators import reconciliation, stock_planning
from shelfmetrics.plans import reconcile, weekly_job
from shelfmetrics.sources import fs
from shelfmetrics.session import work_dir

CALENDAR = "cal_dt date, yr_wk_num int"
SALES = "trans_id long, trans_dt date, store_key long, prod_key long, sales_qty decimal(38,2), sales_amt decimal(38,2)"
STOCK = (
    "cal_dt date, store_key long, prod_key long, inventory_on_hand_qty decimal(38,2), inventory_on_order_qty decimal(38,2),"
    " out_of_stock_flg int, waste_qty decimal(38,2), promotion_flg boolean, next_delivery_dt date"
)


def day(n: int) -> dt.date:
    return dt.date(2023, 1, n)


def sale(n, qty, store=1, trans=1):
    return (trans, day(n), store, 1, Decimal(qty), Decimal(10))


def snapshot(n, on_hand, waste=None, on_order=None, store=1):
    return (day(n), store, 1, Decimal(on_hand), on_order and Decimal(on_order), 0, waste and Decimal(waste), False, None)


@pytest.fixture(scope="module")
def calendar(spark):
    return spark.createDataFrame([(day(n), 202301 + (n - 1) // 7) for n in range(1, 15)], CALENDAR)


def test_ledger_splits_changes_into_deliveries_and_losses(spark, calendar):
    stock = [snapshot(1, 10), snapshot(2, 7, waste=1), snapshot(2, 7, waste=1), snapshot(4, 15), snapshot(8, 9)]
    stock += [snapshot(5, 1), snapshot(5, 2)]  # differing rows: skipped over
    sales = [sale(1, 4), sale(2, 2), sale(3, 3)]  # the first day's sales precede its closing stock
    got = stock_planning.weekly_stock_ledger(spark.createDataFrame(stock, STOCK), spark.createDataFrame(sales, SALES), calendar)
    assert sorted(tuple(map(int, r)) for r in got.collect()) == [
        (202301, 1, 1, 10, 11, 5, 1, 0, 15),
        (202302, 1, 1, 15, 0, 0, 0, 6, 9),
    ]


def test_order_rounds_up_and_counts_the_days_an_item_existed(spark):
    stock = spark.createDataFrame([snapshot(6, 5), snapshot(10, 2, on_order=1), snapshot(10, 50, store=2)], STOCK)
    sales = spark.createDataFrame([sale(7, 3), sale(12, 100)], SALES)  # the second is dated after the last snapshot
    products = spark.createDataFrame([(1, 1), (1, 1)], "prod_key long, status_code int")
    got = {r["store_key"]: r for r in stock_planning.order_proposal(stock, sales, products).collect()}
    assert (got[1]["days_observed"], got[1]["order_qty"]) == (5, 6)  # 14 * 3 / 5 - 3 = 5.4
    assert (got[2]["days_observed"], got[2]["units_sold"], got[2]["order_qty"]) == (1, 0, 0)
    assert stock_planning.order_proposal(stock.limit(0), sales, products).count() == 0


def test_lines_posted_after_their_week_are_late(spark, calendar):
    sales = spark.createDataFrame([sale(3, 1, trans=1), sale(3, 2, trans=2), sale(3, 2, trans=2), sale(9, 1, trans=2)], SALES)
    postings = spark.createDataFrame([(1, day(7)), (2, day(8)), (3, None)], "trans_id long, posted_dt date")
    late = reconciliation.late_sales_lines(sales, postings, calendar)
    assert [tuple(r) for r in reconciliation.late_sales_by_week(late).collect()] == [(day(8), 202301, 2, 1, Decimal(4), Decimal(20))]


def test_alert_when_the_fact_lacks_revenue(spark, calendar):
    outcomes = reconciliation.source_outcomes(spark.createDataFrame([sale(3, 2)], SALES), spark.createDataFrame([snapshot(3, 1)] * 3, STOCK), calendar)
    assert {(r["source_table"], r["outcome"], r["row_count"]) for r in outcomes.collect()} == {
        ("sales_txn", "published", 1), ("inventory_snap", "published", 1), ("inventory_snap", "repeat", 2),
    }
    fact = "total_sales_qty decimal(38,2), total_sales_amt decimal(38,2)"
    reconcile.check_published(outcomes, spark.createDataFrame([(Decimal(2), Decimal(10))], fact))
    with pytest.raises(reconcile.ReconciliationAlert):
        reconcile.check_published(outcomes, spark.createDataFrame([(Decimal(2), Decimal(9))], fact))


def test_configured_run_publishes_the_same_rows_by_other_columns(spark, tiny):
    got = {r["table_name"]: r for r in Q.configured_weekly_run(spark, tiny).collect()}
    fact, stores = Q.weekly_fact_computed(spark, tiny), Q.store_dimension_publish(spark, tiny)
    assert tuple(got["weekly_fact"])[1:] == ("yr_wk_num", fact.select("yr_wk_num").distinct().count(), fact.count())
    assert tuple(got["store_dim"])[1:] == ("market_key", stores.select("market_key").distinct().count(), stores.count())


@pytest.mark.parametrize("change", [{"folders": {}}, {"snapshots": {}}, {"partition_columns": {"store_dim": "colour"}}])
def test_bad_requests_write_nothing(spark, tiny, change):
    root = work_dir(spark, "refused")
    request = Q.run_request(spark, tiny, root)
    with pytest.raises(ValueError):
        weekly_job.run_request(spark, weekly_job.RunRequest(**{**vars(request), **change}))
    assert not any(fs.is_folder(spark, request.folders[name]) for name in weekly_job.OUTPUTS)
