"""Work on nearly unique rows: tasks pass them on or sort them, and never hold all of their input (rows invented for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from shelfmetrics.operators import daily, history, quality, reconciliation, reports, transfers
from shelfmetrics.schemas import CALENDAR, INVENTORY, PRODUCT, SALES
from shelfmetrics.session import work_dir
from shelfmetrics.sources.csv import OPEN_WRITERS_CONF, write_csv_files

DAY = dt.date(2023, 1, 1)


def snapshot(store=1, on_hand=5):
    return (DAY, store, 1, None if on_hand is None else Decimal(on_hand), None, 0, None, False, None)


def line(trans, qty=1):
    return (trans, 1, 1, DAY, 900, Decimal(qty), Decimal(1), Decimal(1), None, Decimal(1), None, None)


@pytest.fixture
def tables(spark):
    return {
        "inventory": spark.createDataFrame([snapshot()], INVENTORY),
        "sales": spark.createDataFrame([line(1)], SALES),
        "product": spark.createDataFrame([], PRODUCT),
        "calendar": spark.createDataFrame([], CALENDAR),
    }


def before_shuffle(df, column):
    """Plan of the stage that reads the table with the given column, up to its shuffle."""
    plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    scan = next(i for i, text in enumerate(plan) if "Scan" in text and f"{column}#" in text)
    exchange = max(i for i, text in enumerate(plan[:scan]) if "Exchange" in text)
    return "\n".join(plan[exchange + 1:scan])


SNAPSHOT_QUERIES = {
    "daily_inventory_stage": lambda t: daily.daily_inventory(t["inventory"]),
    "stock_transfer_sources": lambda t: daily.agreeing_snapshots(t["inventory"]),
    "stockout_streaks": lambda t: history.stockout_streaks(daily.daily_inventory(t["inventory"])),
    "daily_store_stock_position": lambda t: reports.daily_store_stock_position(daily.daily_inventory(t["inventory"])),
    "stock_carry_forward": lambda t: history.stock_carry_forward(daily.daily_sales(t["sales"]), daily.daily_inventory(t["inventory"])),
    "dead_stock_pairs": lambda t: history.dead_stock_pairs(daily.daily_sales(t["sales"]), daily.daily_inventory(t["inventory"]), t["calendar"]),
    "promotion_stockout_risk": lambda t: reports.promotion_stockout_risk(t["inventory"], t["product"], t["calendar"]),
}


@pytest.mark.parametrize("query", SNAPSHOT_QUERIES)
def test_snapshots_are_dealt_out_before_they_are_grouped(tables, query):
    assert "Aggregate" not in before_shuffle(SNAPSHOT_QUERIES[query](tables), "waste_qty")


@pytest.mark.parametrize("query", SNAPSHOT_QUERIES)
def test_more_snapshots_are_sorted_by_more_tasks(spark, tables, monkeypatch, query):
    monkeypatch.setattr(daily, "SORTED_ROWS", 2)
    tables["inventory"] = spark.createDataFrame([snapshot(n) for n in range(99)], INVENTORY)
    plan = SNAPSHOT_QUERIES[query](tables)._jdf.queryExecution().executedPlan().toString()
    assert ", 50), REPARTITION_BY_NUM" in plan


def test_more_days_are_put_in_order_by_more_tasks(tables, monkeypatch):
    monkeypatch.setattr(daily, "SORTED_ROWS", 2)
    found = history.stock_carry_forward(daily.daily_sales(tables["sales"]), daily.daily_inventory(tables["inventory"]), rows=99)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count(", 50), REPARTITION_BY_NUM") == 1 and "Window" in plan
    assert [(r.known_snapshot_dt, r.known_stock_qty) for r in found.collect()] == [(DAY, 5)]


def test_more_items_look_for_the_nearest_store_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(daily, "SORTED_ROWS", 2)
    missing = spark.createDataFrame([(DAY, 1, n) for n in range(60)], "cal_dt date, store_key long, prod_key long")
    held = missing.selectExpr("cal_dt", "prod_key", "2L AS from_store_key", "5 AS from_stock_qty")
    positions = spark.createDataFrame([(1, 50.0, 8.0), (2, 50.0, 8.1)], "store_key long, latitude double, longitude double")
    found = transfers._nearest_within(missing, held, positions, 25.0)
    assert "), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.prod_key, r.best.from_store_key) for r in found.collect()} == {(n, 2) for n in range(60)}


def test_identical_snapshots_merge_and_differing_ones_are_told(spark):
    rows = [snapshot(1), snapshot(1), snapshot(2, None), snapshot(2, None), snapshot(3), snapshot(3, 6), snapshot(4, None), snapshot(4), snapshot(None), snapshot(None)]
    groups = daily.snapshot_groups(spark.createDataFrame(rows, INVENTORY))
    assert {(r.store_key, r.rows, r.differs) for r in groups.collect()} == {(1, 2, False), (2, 2, False), (3, 2, True), (4, 2, True), (None, 2, False)}


def test_late_lines_are_not_sorted_to_find_their_posting(spark, tables):
    postings = spark.createDataFrame([(1, DAY)], "trans_id bigint, posted_dt date")
    plan = reconciliation.late_sales_lines(tables["sales"], postings, tables["calendar"])._jdf.queryExecution().executedPlan().toString()
    join = next(text for text in plan.splitlines() if "Join [trans_id" in text)
    assert "ShuffledHashJoin" in join


def test_copies_of_lines_are_counted_after_the_shuffle(spark):
    found = quality.duplicate_sales_lines(spark.createDataFrame([line(1), line(1), line(1), line(2), line(2, 3), line(None), line(None)], SALES))
    assert "Aggregate" not in before_shuffle(found, "ship_cost")
    assert {(r.trans_id, r.copies) for r in found.collect()} == {(1, 3), (None, 2)}


def test_conflicts_are_counted_after_the_shuffle(spark):
    rows = [snapshot(1), snapshot(1), snapshot(2), snapshot(2, None), snapshot(2), snapshot(3), snapshot(None), snapshot(None)]
    found = quality.inventory_key_conflicts(spark.createDataFrame(rows, INVENTORY))
    assert "Aggregate" not in before_shuffle(found, "waste_qty")
    assert {(r.store_key, r.total_rows, r.distinct_rows, r.conflicting) for r in found.collect()} == {(1, 2, 1, False), (2, 3, 2, True)}


def test_rows_are_not_sorted_by_file(spark, monkeypatch):
    open_writers, write = [], DataFrameWriter.csv
    monkeypatch.setattr(DataFrameWriter, "csv", lambda self, *a, **b: (open_writers.append(int(spark.conf.get(OPEN_WRITERS_CONF))), write(self, *a, **b))[1])
    path, before = work_dir(spark, "open_writers"), spark.conf.get(OPEN_WRITERS_CONF)
    write_csv_files(spark.range(100).coalesce(1), path, 50)
    assert open_writers[0] > 1 and spark.conf.get(OPEN_WRITERS_CONF) == before
    assert sorted(r.id for r in spark.read.csv(path, header=True, schema="id long").collect()) == list(range(100))
