"""Arrival checks on hand-made landing listings (paths invented for the tests)."""

import datetime as dt

import pytest
from shelfmetrics.schemas import CALENDAR, LANDING

DAY = dt.date(2024, 5, 14)
T0 = dt.datetime(2024, 5, 14, 19, 0, tzinfo=dt.timezone.utc)
TABLES = ["calendar", "inventory", "product", "sales", "store"]
ROOT = "s3a://bucket/raw"


def listing(spark, rows):
    return spark.createDataFrame(rows, LANDING)


def calendar(spark, days=(DAY, DAY - dt.timedelta(days=1))):
    return spark.createDataFrame([(d, "RETAIL", "1", "x", 2024, 20, 202420, 5, 202405, 2, 20242) for d in days], CALENDAR)


def full_batch(day=DAY, order=TABLES, length=100):
    return [(f"{ROOT}/{t}_{day.isoformat()}.csv", length, T0 + dt.timedelta(minutes=i)) for i, t in enumerate(order)]


def test_outcome_alerts_on_missing_tables_and_triggers_when_ready(spark):
    import json

    from shelfmetrics.plans.arrival_check import check_batch

    partial = [r for r in full_batch() if "sales" not in r[0] and "store" not in r[0]]
    out = check_batch(listing(spark, partial), DAY)
    assert not out.ready and out.missing == ["sales", "store"] and out.payload is None
    assert "missing tables: sales, store" in out.alert
    done = check_batch(listing(spark, full_batch()), DAY)
    assert done.ready and done.alert is None
    assert json.loads(done.payload)["conf"]["calendar"] == f"{ROOT}/calendar_2024-05-14.csv"


def test_date_slice_reads_only_partitions_in_range(spark, tiny):
    import contextlib
    import io

    from shelfmetrics import queries as Q

    df = Q.published_fact_date_slice(spark, tiny)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    assert "PartitionFilters: [isnotnull(cal_dt" in buf.getvalue() and "(cal_dt#" in buf.getvalue()
