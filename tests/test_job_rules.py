"""What the weekly job and its audit do with rows that they refuse or leave out (rows invented for the tests)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shelfmetrics import queries as Q
from shelfmetrics.operators import daily
from shelfmetrics.plans import weekly_job
from shelfmetrics.schemas import CALENDAR, INVENTORY, PRODUCT, SALES, STORE
from shelfmetrics.session import work_dir


def day(n):
    return dt.date(2023, 1, 1) + dt.timedelta(days=n)


def sale(n, qty):
    return (1, 1, 1, day(n), 900, Decimal(qty), Decimal(1), Decimal(10), None, Decimal(1), None, None)


def snapshot(n, on_hand):
    return (day(n), 1, 1, Decimal(on_hand), None, 0, None, False, None)


def date(n, week=None):
    return (day(n), "RETAIL", "1", "Sunday", 2023, 1, week, 1, 202301, 1, 20231)


WEEKS = [date(n, 202301 + n // 7) for n in range(14)]


def table_set(spark, sales, stocks, days):
    """A folder of small tables, as the named queries read it."""
    root = work_dir(spark, "tables")
    tables = {"sales_txn": (sales, SALES), "inventory_snap": (stocks, INVENTORY), "calendar_days": (days, CALENDAR), "stores": ([], STORE), "products": ([], PRODUCT)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def outcomes(df):
    return {(r["source_table"], r["outcome"]): r["row_count"] for r in df.collect()}


def test_reconciliation_reports_what_the_weekly_job_refuses(spark):
    # The contradicting snapshots lie off the calendar, which is the first outcome that applies to them.
    conflict = table_set(spark, [sale(3, 1)], [snapshot(400, 1), snapshot(400, 2), snapshot(3, 1)], WEEKS)
    assert outcomes(Q.source_to_fact_reconciliation(spark, conflict)) == {
        ("sales_txn", "published"): 1, ("inventory_snap", "off_calendar"): 2, ("inventory_snap", "published"): 1,
    }
    repeated = table_set(spark, [sale(3, 1)], [snapshot(3, 1)], [*WEEKS, WEEKS[5]])  # a date that no row has
    assert outcomes(Q.source_to_fact_reconciliation(spark, repeated)) == {("sales_txn", "published"): 1, ("inventory_snap", "published"): 1}


def test_calendar_dates_without_a_week_keep_their_days(spark):
    root = table_set(spark, [sale(3, 1), sale(4, 1), sale(400, 1)], [], [*WEEKS[:3], date(3), *WEEKS[4:]])
    got = {r["cal_dt"]: (r["yr_wk_num"], r["week_end_dt"]) for r in Q.days_with_week(spark, root).collect()}
    assert got == {day(3): (None, None), day(4): (202301, day(6))}
    assert Q.weekly_fact_computed(spark, root).agg(F.sum("total_sales_qty")).first()[0] == 1


def test_rows_of_every_date_reach_the_report(spark):
    root = table_set(spark, [sale(3, 1), sale(90, 1), sale(-90, 1), (*sale(3, 1)[:3], None, *sale(3, 1)[4:])], [snapshot(99, 1)], WEEKS)
    published = Q.publish_batch(spark, root, "report")
    report = spark.read.parquet(f"{published.paths['weekly_fact'].rsplit('/', 1)[0]}/_left_out_rows")
    assert {tuple(r) for r in report.collect()} == {("sales", "null_key", 1), ("sales", "outside_calendar", 2), ("inventory", "null_key", 0), ("inventory", "outside_calendar", 1)}


def test_days_by_item_are_the_daily_fact_and_need_one_shuffle_of_snapshots(spark):
    sales = spark.createDataFrame([sale(3, 1), sale(3, 2), sale(4, 1), (1, None, 1, *sale(5, 1)[3:])], SALES)
    stocks = spark.createDataFrame([snapshot(3, 1), snapshot(3, 1), snapshot(6, 0)], INVENTORY)
    got = daily.daily_fact_by_item(daily.sales_by_day(sales), stocks)
    want = daily.daily_fact(daily.daily_sales(sales), daily.daily_inventory(stocks))
    assert sorted(map(str, got.where("prod_key IS NOT NULL").select(*want.columns).collect())) == sorted(map(str, want.collect()))
    assert {(r.cal_dt, r.prod_key, r.lines, r.rows) for r in got.collect()} == {(day(3), 1, 2, 2), (day(4), 1, 1, 0), (day(5), None, 1, 0), (day(6), 1, None, 1)}
    plan = got.groupBy("store_key", "prod_key").count()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2  # sales by day, then everything by item


def test_the_job_stages_weeks_not_days(spark, monkeypatch):
    staged, materialize = [], weekly_job.materialize
    monkeypatch.setattr(weekly_job, "materialize", lambda df, name: staged.append(df.columns) or materialize(df, name))
    root = table_set(spark, [sale(3, 1), sale(4, 1)], [snapshot(3, 1)], WEEKS)
    assert [r.row_count for r in Q.configured_weekly_run(spark, root).where("table_name = 'weekly_fact'").collect()] == [1]
    assert len(staged) == 1 and "yr_wk_num" in staged[0]
