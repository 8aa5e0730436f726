"""Random small tables with awkward rows: the weekly job equals its SQL statement.

The generated rows are made up for the test: NULL keys and measures, returns,
exact repeats, negative stock, dates outside the calendar.
"""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfmetrics import reference_sql
from shelfmetrics.operators.daily import daily_fact, daily_inventory, daily_sales
from shelfmetrics.operators.weekly import weekly_fact
from shelfmetrics.schemas import CALENDAR, INVENTORY, SALES
from tests.compare import assert_same_rows

START = dt.date(2023, 1, 1)  # a Sunday
DAYS = 21

money = st.one_of(st.none(), st.integers(-500, 3000).map(lambda c: Decimal(c).scaleb(-2)))
key = st.one_of(st.none(), st.integers(1, 3))
day = st.one_of(st.none(), st.integers(-3, DAYS + 3).map(lambda i: START + dt.timedelta(days=i)))

sale = st.tuples(st.integers(1, 40), key, key, day, st.integers(700, 2259), money, money, money, money, money, money, money)
snap_value = st.tuples(money, money, st.one_of(st.none(), st.sampled_from([0, 1, 2])), money, st.one_of(st.none(), st.booleans()), st.none())


def calendar_rows():
    rows = []
    for i in range(DAYS):
        d = START + dt.timedelta(days=i)
        wk = 202301 + i // 7
        rows.append((d, "RETAIL", str(i % 7 + 1), d.strftime("%A"), d.year, wk % 100, wk, d.month, d.year * 100 + d.month, 1, d.year * 10 + 1))
    return rows


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(
    sales=st.lists(sale, min_size=1, max_size=60),
    snaps=st.dictionaries(st.tuples(st.integers(0, DAYS + 2), st.integers(1, 3), st.integers(1, 3)), snap_value, max_size=40),
    repeats=st.integers(0, 5),
)
def test_weekly_fact_equals_its_statement_on_awkward_rows(spark, sales, snaps, repeats):
    folder = tempfile.mkdtemp(prefix="shelfmetrics-prop-")
    inv_rows = [(START + dt.timedelta(days=d), s, p, *v) for (d, s, p), v in snaps.items()]
    inv_rows += inv_rows[:repeats]
    sales_rows = sales + sales[:repeats]
    s = write(spark, folder, "sales_txn", sales_rows, SALES)
    i = write(spark, folder, "inventory_snap", inv_rows, INVENTORY)
    c = write(spark, folder, "calendar_days", calendar_rows(), CALENDAR)
    assert_same_rows(weekly_fact(s, i, c), folder, reference_sql.statement("weekly_inventory_fact"))
    assert_same_rows(daily_fact(daily_sales(s), daily_inventory(i)), folder, reference_sql.statement("daily_fact_stage"))
    total = sum((r[7] for r in sales_rows if r[7] is not None and r[1] is not None and r[2] is not None and r[3] is not None and 0 <= (r[3] - START).days < DAYS), Decimal(0))
    weekly_total = sum((r["total_sales_amt"] for r in weekly_fact(s, i, c).collect()), Decimal(0))
    assert weekly_total == total
