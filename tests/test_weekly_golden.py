"""A hand-checked week: every metric of the weekly fact on a tiny calendar."""

import contextlib
import datetime as dt
import io
from decimal import Decimal

import pytest

from shelfmetrics.operators.weekly import weekly_fact
from shelfmetrics.schemas import CALENDAR, INVENTORY, SALES

D = dt.date.fromisoformat


def calendar_rows():
    rows = []
    start = D("2024-12-23")
    for i in range(14):
        d = start + dt.timedelta(days=i)
        wk = 202452 if i < 7 else 202501
        rows.append((d, "RETAIL", str(i % 7 + 1), d.strftime("%A"), d.year, wk % 100, wk, d.month, d.year * 100 + d.month, (d.month - 1) // 3 + 1, d.year * 10 + (d.month - 1) // 3 + 1))
    return rows


def sale(day, store, prod, qty, amt, cost):
    return (1, prod, store, D(day), 1200, Decimal(qty), None, Decimal(amt), None, Decimal(cost), None, None)


SALES_ROWS = [
    sale("2024-12-23", 1, 10, 2, 20, 12),
    sale("2024-12-23", 1, 10, 3, 36, 18),
    sale("2024-12-25", 1, 10, 4, 40, 24),
    sale("2024-12-26", 1, 10, 1, 10, 6),
    sale("2024-12-31", 1, 10, 2, 20, 12),
    sale("2025-01-02", 1, 10, 6, 66, 36),
    sale("2024-12-24", 2, 10, 5, 50, 30),
    sale("2024-12-24", 2, 20, 1, 8, 5),
    sale("2024-12-27", 2, 20, -1, -8, -5),
    sale("2025-02-01", 1, 10, 9, 90, 54),
]


def snap(day, store, prod, on_hand, on_order, oos):
    return (D(day), store, prod, Decimal(on_hand), Decimal(on_order), oos, None, None, None)


INVENTORY_ROWS = [
    snap("2024-12-23", 1, 10, 9, 0, 0),
    snap("2024-12-25", 1, 10, 1, 20, 0),
    snap("2024-12-26", 1, 10, 0, 20, 1),
    snap("2024-12-27", 1, 10, 0, 20, 1),
    snap("2024-12-29", 1, 10, 5, 15, 0),
    snap("2024-12-31", 1, 10, 2, 15, 0),
    snap("2024-12-29", 1, 20, 7, 0, 0),
    snap("2024-12-29", 2, 20, 3, 0, 0),
]


@pytest.fixture(scope="module")
def fact(spark):
    sales = spark.createDataFrame(SALES_ROWS, SALES)
    inventory = spark.createDataFrame(INVENTORY_ROWS, INVENTORY)
    calendar = spark.createDataFrame(calendar_rows(), CALENDAR)
    return {(r["yr_wk_num"], r["store_key"], r["prod_key"]): r for r in weekly_fact(sales, inventory, calendar).collect()}


def test_row_set(fact):
    assert set(fact) == {(202452, 1, 10), (202452, 1, 20), (202452, 2, 10), (202452, 2, 20), (202501, 1, 10)}


def test_week_with_every_condition(fact):
    r = fact[(202452, 1, 10)]
    assert r["cal_dt"] == D("2024-12-29")
    assert r["total_sales_qty"] == Decimal("10") and r["total_sales_amt"] == Decimal("106")
    assert r["avg_sales_price"] == pytest.approx(10.6)
    assert r["eow_stock_on_hand_qty"] == Decimal("5") and r["eow_ordered_stock_qty"] == Decimal("15")
    assert r["total_cost_amt"] == Decimal("60")
    assert r["no_stock_instances"] == 2 and r["low_stock_instances"] == 1 and r["total_low_stock_impact"] == 3
    assert r["out_of_stock_pct"] == pytest.approx(2 / 7) and r["in_stock_pct"] == pytest.approx(5 / 7)
    assert r["potential_low_stock_impact"] == Decimal("30")
    assert r["no_stock_impact"] == Decimal("10")
    assert r["weeks_of_supply"] == pytest.approx(0.5)


def test_stock_without_sales_and_sales_without_stock(fact):
    r = fact[(202452, 1, 20)]
    assert r["total_sales_qty"] == 0 and r["avg_sales_price"] is None and r["eow_stock_on_hand_qty"] == Decimal("7")
    assert r["weeks_of_supply"] is None
    r = fact[(202452, 2, 10)]
    assert r["eow_stock_on_hand_qty"] is None and r["avg_sales_price"] == pytest.approx(10.0)


def test_return_nets_off_and_zero_divisor(fact):
    r = fact[(202452, 2, 20)]
    assert r["total_sales_qty"] == 0 and r["total_sales_amt"] == 0
    assert r["avg_sales_price"] is None and r["weeks_of_supply"] is None


def test_latest_snapshot_closes_the_week(fact):
    r = fact[(202501, 1, 10)]
    assert r["cal_dt"] == D("2025-01-05")
    assert r["total_sales_qty"] == Decimal("8") and r["total_sales_amt"] == Decimal("86")
    assert r["eow_stock_on_hand_qty"] == Decimal("2") and r["weeks_of_supply"] == pytest.approx(0.25)
    assert r["low_stock_instances"] == 0 and r["no_stock_instances"] == 0


def test_conflicting_snapshots_fail_the_run(spark):
    rows = INVENTORY_ROWS + [snap("2024-12-23", 1, 10, 8, 0, 0)]
    inventory = spark.createDataFrame(rows, INVENTORY)
    sales = spark.createDataFrame(SALES_ROWS, SALES)
    calendar = spark.createDataFrame(calendar_rows(), CALENDAR)
    with pytest.raises(Exception, match="differing inventory snapshots for cal_dt=2024-12-23, store_key=1, prod_key=10"):
        weekly_fact(sales, inventory, calendar).collect()


def test_identical_repeats_count_once(spark, fact):
    inventory = spark.createDataFrame(INVENTORY_ROWS + INVENTORY_ROWS[:2], INVENTORY)
    calendar = spark.createDataFrame(calendar_rows() + calendar_rows()[:3], CALENDAR)
    sales = spark.createDataFrame(SALES_ROWS, SALES)
    again = {(r["yr_wk_num"], r["store_key"], r["prod_key"]): r for r in weekly_fact(sales, inventory, calendar).collect()}
    assert again == fact


def test_plan_stays_in_the_jvm_with_three_fact_shuffles(spark, sf):
    from shelfmetrics.sources import tables as T

    df = weekly_fact(T.sales(spark, sf), T.inventory(spark, sf), T.calendar(spark, sf))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    fact_shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "store_key" in line]
    assert len(fact_shuffles) == 3
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    text = buf.getvalue()
    assert "ReadSchema: struct<prod_key:bigint,store_key:bigint,trans_dt:date,sales_qty:decimal(38,2),sales_amt:decimal(38,2),sales_cost:decimal(38,2)>" in text
    assert "PushedFilters: [IsNotNull(trans_dt), IsNotNull(store_key), IsNotNull(prod_key)]" in text


def test_strict_closing_stock_needs_a_last_day_snapshot(spark):
    sales = spark.createDataFrame(SALES_ROWS, SALES)
    inventory = spark.createDataFrame(INVENTORY_ROWS, INVENTORY)
    calendar = spark.createDataFrame(calendar_rows(), CALENDAR)
    rows = {(r["yr_wk_num"], r["store_key"], r["prod_key"]): r for r in weekly_fact(sales, inventory, calendar, strict=True).collect()}
    last = rows[(202501, 1, 10)]
    assert last["eow_stock_on_hand_qty"] is None and last["eow_ordered_stock_qty"] is None and last["weeks_of_supply"] is None
    assert rows[(202452, 1, 10)]["eow_stock_on_hand_qty"] == Decimal("5")
