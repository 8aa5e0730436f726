"""CSV snapshots, partitioned Parquet, the export and the typed load (values invented for the tests)."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from shelfmetrics.plans import export, load
from shelfmetrics.schemas import PRODUCT, STORE
from shelfmetrics.sources.csv import read_csv, write_csv
from shelfmetrics.sources.parquet import read_partitioned, write_partitioned


def fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="shelfmetrics-io-"), name)


def product(key, name, brand="B"):
    return (key, name, Decimal("1.00"), None, brand, 1, "active", 1, "C1", 11, "S11")


ODD_NAMES = [
    "a/b: c", "  outer spaces  ", "", None, 'say "cheese", please', "line\nbreak", "Ünïcödé ☃", "x" * 400, "007", "\\N",
]


def test_csv_round_trip_keeps_every_value(spark):
    rows = [product(i, n) for i, n in enumerate(ODD_NAMES)] + [product(0, ODD_NAMES[0])]
    df = spark.createDataFrame(rows, PRODUCT)
    path = fresh("product.csv")
    write_csv(df, path)
    back = read_csv(spark, path, PRODUCT)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    first_part = sorted(f for f in os.listdir(path) if f.startswith("part-"))[0]
    assert open(os.path.join(path, first_part)).readline().startswith("prod_key,prod_name,vol")


def test_csv_header_must_match_declared_order(spark):
    df = spark.createDataFrame([product(1, "a")], PRODUCT)
    path = fresh("product.csv")
    write_csv(df.select(*reversed(df.columns)), path)
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, path, PRODUCT).collect()
    upper = fresh("product.csv")
    write_csv(df.toDF(*[c.upper() for c in df.columns]), upper)
    assert read_csv(spark, upper, PRODUCT).count() == 1


def test_partitioned_round_trip_with_awkward_values_and_whole_replace(spark):
    rows = [product(i, n) for i, n in enumerate(ODD_NAMES)] + [product(99, "a/b: c")]
    df = spark.createDataFrame(rows, PRODUCT)
    path = fresh("product_dim")
    write_partitioned(df, path, "prod_name")
    back = read_partitioned(spark, path, PRODUCT, "prod_name")
    assert back.columns == df.columns
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    assert all(len(f.encode()) < 255 for f in os.listdir(path))
    one = spark.createDataFrame([product(1, "only")], PRODUCT)
    write_partitioned(one, path, "prod_name")
    assert [r["prod_name"] for r in read_partitioned(spark, path, PRODUCT, "prod_name").collect()] == ["only"]
    assert sorted(f for f in os.listdir(path) if f.startswith("prod_name=")) == ["prod_name=only"]


def test_partition_filter_reads_only_matching_folders(spark):
    rows = [(dt.date(2024, 1, d), 1, 1, None, None, 0, None, None, None) for d in (1, 2, 3)]
    from shelfmetrics.schemas import INVENTORY

    df = spark.createDataFrame(rows, INVENTORY)
    path = fresh("inv")
    write_partitioned(df, path, "cal_dt")
    sliced = read_partitioned(spark, path, INVENTORY, "cal_dt").where(F.col("cal_dt") == dt.date(2024, 1, 2))
    assert [r["cal_dt"] for r in sliced.collect()] == [dt.date(2024, 1, 2)]
    assert "PartitionFilters: [isnotnull(cal_dt" in sliced._jdf.queryExecution().executedPlan().toString()


def test_export_writes_dated_snapshots_and_replaces_a_same_day_export(spark, tiny):
    from shelfmetrics.sources import tables

    root = fresh("landing")
    out = {r["table_name"]: r for r in export.export_snapshot(spark, tables.source_tables(spark, tiny), root, "2022-06-30").collect()}
    assert set(out) == {"calendar", "inventory", "product", "sales", "store"}
    sales = tables.sales(spark, tiny)
    assert out["sales"]["row_count"] == sales.where(F.col("trans_dt") <= dt.date(2022, 6, 30)).count()
    assert out["store"]["row_count"] == tables.stores(spark, tiny).count()
    visible = sorted(f for f in os.listdir(root) if not f.startswith("."))
    assert visible == [f"{t}_2022-06-30.csv" for t in ["calendar", "inventory", "product", "sales", "store"]]
    again = {r["table_name"]: r["row_count"] for r in export.export_snapshot(spark, tables.source_tables(spark, tiny), root, "2022-06-30").collect()}
    assert again == {k: v["row_count"] for k, v in out.items()}
    assert not [f for f in os.listdir(root) if ".inprogress-" in f]


def store(key, postal="12345", addr="1 Main St"):
    return (key, "S1", "Store", addr, "City", "R", "CA", "Canada", postal, "Prov", "P", "T", "Type", True, Decimal("1.000"), 1, "M", 2, "SM", Decimal("1.000000"), Decimal("2.000000"))


def test_load_is_all_or_nothing(spark, tiny):
    from shelfmetrics.sources import tables

    root = fresh("load")
    source = tables.source_tables(spark, tiny)
    source["store"] = spark.createDataFrame([store(1), store(2, postal="12345678901")], STORE)
    export.export_snapshot(spark, source, f"{root}/landing", "2022-06-30")
    out = {r["table_name"]: (r["rows_loaded"], r["bad_rows"]) for r in load.raw_table_load(spark, export.snapshot_manifest(f"{root}/landing", "2022-06-30"), f"{root}/tables").collect()}
    assert out["store"] == (0, 1)
    assert out["calendar"] == (tables.calendar(spark, tiny).count(), 0)
    rules = spark.read.parquet(f"{root}/tables/_rejected/store").collect()
    assert [(r["key_value"], r["column_name"], r["rule"]) for r in rules] == [("2", "postal_zip_cd", "too_long")]
    assert spark.table("raw_store").count() == 0
    assert spark.table("raw_calendar").count() == out["calendar"][0]


def test_weekly_job_reports_left_out_rows_and_publishes_four_tables(spark, tiny):
    import duckdb

    from shelfmetrics.operators.weekly import weekly_fact
    from shelfmetrics.plans import weekly_job
    from shelfmetrics.sources import tables

    out = fresh("published")
    published = weekly_job.run_weekly_job(spark, tables.source_tables(spark, tiny), out)
    assert {tuple(r) for r in spark.read.parquet(f"{out}/_left_out_rows").collect()} == set(published.dropped)
    assert sorted(f for f in os.listdir(out) if not f.startswith("_")) == ["calendar_dim", "product_dim", "store_dim", "weekly_fact"]
    got = {(t, r): n for t, r, n in published.dropped}
    con = duckdb.connect()
    sales = os.path.join(tiny, "sales_txn.parquet")
    cal = os.path.join(tiny, "calendar_days.parquet")
    null_key, outside = con.execute(
        f"SELECT COUNT(*) FILTER (WHERE trans_dt IS NULL OR store_key IS NULL OR prod_key IS NULL),"
        f" COUNT(*) FILTER (WHERE trans_dt IS NOT NULL AND store_key IS NOT NULL AND prod_key IS NOT NULL"
        f" AND trans_dt NOT IN (SELECT cal_dt FROM '{cal}')) FROM '{sales}'"
    ).fetchone()
    assert got[("sales", "null_key")] == null_key and got[("sales", "outside_calendar")] == outside
    expected = weekly_fact(tables.sales(spark, tiny), tables.inventory(spark, tiny), tables.calendar(spark, tiny))
    assert published.read(spark, "weekly_fact").exceptAll(expected).count() == 0
    assert published.read(spark, "weekly_fact").count() == expected.count()


def test_weekly_job_publishes_nothing_on_conflicting_snapshots(spark, tiny):
    from shelfmetrics.plans import weekly_job
    from shelfmetrics.sources import tables

    source = tables.source_tables(spark, tiny)
    first = source["inventory"].where(F.col("cal_dt").isNotNull() & F.col("store_key").isNotNull() & F.col("prod_key").isNotNull()).limit(1)
    changed = first.withColumn("inventory_on_hand_qty", F.col("inventory_on_hand_qty") + 1)
    source["inventory"] = source["inventory"].unionByName(changed)
    out = fresh("published")
    with pytest.raises(Exception, match="differing inventory snapshots"):
        weekly_job.run_weekly_job(spark, source, out)
    assert not os.path.exists(os.path.join(out, "weekly_fact", "_SUCCESS"))
    assert not os.path.exists(os.path.join(out, "store_dim"))


def test_rule_report_names_bad_types_in_a_snapshot(spark):
    path = fresh("store.csv")
    text = spark.createDataFrame([("1", "x"), ("not a number", "y")], "store_key string, store_num string")
    full = text.select(*[F.col(f.name) if f.name in text.columns else F.lit(None).cast("string").alias(f.name) for f in STORE.fields])
    write_csv(full, path)
    rules = {(r["key_value"], r["column_name"], r["rule"]) for r in load.rule_report(spark, "store", path).collect()}
    assert rules == {("not a number", "store_key", "bad_type")}


def test_scale_settings_size_partitions_to_the_input():
    from shelfmetrics.session import scale_settings

    conf = scale_settings(100 * 2**40, total_cores=8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert scale_settings(10 * 2**20, total_cores=8)["spark.sql.shuffle.partitions"] == "16"


def test_incremental_merge_rewrites_only_touched_weeks_and_is_idempotent(spark, tiny):
    from shelfmetrics.operators import snapshots
    from shelfmetrics.operators.weekly import weekly_fact
    from shelfmetrics.plans import merge
    from shelfmetrics.sources import tables

    base = tables.source_tables(spark, tiny)

    def cut(day):
        return {**base, "sales": snapshots.sales_as_of(base["sales"], day), "inventory": snapshots.inventory_as_of(base["inventory"], day)}

    from shelfmetrics.plans import versions

    root = fresh("weekly_fact")
    first = weekly_fact(cut("2023-06-14")["sales"], cut("2023-06-14")["inventory"], base["calendar"])
    before = versions.commit(spark, root, "2023-06-14", {"weekly_fact": versions.write_output(root, "weekly_fact", first, "cal_dt")})
    versions.switch(spark, root, before.number)
    (old_run,) = before.outputs["weekly_fact"].folders
    merged = merge.merge_weekly_fact(spark, cut("2023-06-28"), root, "2023-06-14", "2023-06-28")
    folders = merged.outputs["weekly_fact"].folders
    touched = {"cal_dt=2023-06-17", "cal_dt=2023-06-24", "cal_dt=2023-07-01"}
    assert {f.split("/")[1] for f in folders if not f.startswith(old_run)} <= touched
    untouched = {d for d in os.listdir(f"{root}/weekly_fact/{old_run}") if d.startswith("cal_dt=")} - touched
    assert {f.split("/")[1] for f in folders if f.startswith(old_run)} == untouched
    full = weekly_fact(cut("2023-06-28")["sales"], cut("2023-06-28")["inventory"], base["calendar"])
    back = versions.read(spark, root, versions.current(spark, root), "weekly_fact")
    assert back.count() == full.count() and back.exceptAll(full).count() == 0
    assert versions.read(spark, root, before, "weekly_fact").exceptAll(first).count() == 0
    assert merge.merge_weekly_fact(spark, cut("2023-06-28"), root, "2023-06-14", "2023-06-28") == merged
