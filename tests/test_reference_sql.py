"""Every query that ships a reference SQL statement returns exactly its rows."""

import pytest
from pyspark.sql import functions as F

from shelfmetrics import queries as Q
from shelfmetrics import reference_sql
from tests.compare import assert_same_rows

NAMES = [n for n in reference_sql.names() if hasattr(Q, n)]
# Queries checked on the larger table set too (the weekly job and its inputs).
CORE = ["daily_sales_stage", "daily_inventory_stage", "daily_fact_stage", "weekly_inventory_fact", "abc_product_classification"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_small(spark, tiny, name):
    assert_same_rows(getattr(Q, name)(spark, tiny), tiny, reference_sql.statement(name))


@pytest.mark.parametrize("name", CORE)
def test_matches_reference_sql(spark, sf, name):
    assert_same_rows(getattr(Q, name)(spark, sf), sf, reference_sql.statement(name))


@pytest.mark.parametrize("name", ["weekly_inventory_fact"])
def test_results_do_not_depend_on_the_session_time_zone(spark, tiny, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = getattr(Q, name)(spark, tiny)
        stamps = [c for c, t in df.dtypes if t == "timestamp"]
        rows = df.select(*[F.unix_micros(c).alias(c) if c in stamps else F.col(c) for c in df.columns]).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    df = getattr(Q, name)(spark, tiny)
    again = df.select(*[F.unix_micros(c).alias(c) if c in stamps else F.col(c) for c in df.columns]).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
