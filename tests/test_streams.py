"""Streams fed file by file, out of order and across restarts, equal the batch answers."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from shelfmetrics.schemas import LANDING
from shelfmetrics.sources import tables as T
from shelfmetrics.streaming import arrival_refresh, daily_store_sales, stockout_alerts
from tests.compare import assert_same_rows
from shelfmetrics import reference_sql


def split_into_files(df, folder, parts, order_col, seed=3):
    """Write ``df`` as ``parts`` files whose rows are shuffled across dates."""
    shuffled = df.withColumn("_bucket", (F.rand(seed) * parts).cast("int"))
    for b in range(parts):
        shuffled.where(F.col("_bucket") == b).drop("_bucket").coalesce(1).write.parquet(f"{folder}/staging_{b}")
    return [f"{folder}/staging_{b}" for b in range(parts)]


def move_parts(staging, target):
    os.makedirs(target, exist_ok=True)
    for f in os.listdir(staging):
        if f.startswith("part-"):
            os.rename(os.path.join(staging, f), os.path.join(target, f"{os.path.basename(staging)}-{f}"))


def test_daily_store_sales_survives_a_restart(spark, tiny):
    root = tempfile.mkdtemp(prefix="shelfmetrics-stream-")
    stagings = split_into_files(T.sales(spark, tiny), root, 4, "trans_dt")
    src, out, ck = f"{root}/in", f"{root}/out", f"{root}/ck"
    for s in stagings[:2]:
        move_parts(s, src)
    daily_store_sales.run(spark, src, out, ck, max_files_per_trigger=1)
    for s in stagings[2:]:
        move_parts(s, src)
    daily_store_sales.run(spark, src, out, ck, max_files_per_trigger=1)
    assert_same_rows(daily_store_sales.current_totals(spark, out), tiny, reference_sql.statement("streaming_daily_store_sales"))


def test_stockout_alerts_handle_late_snapshots(spark, tiny):
    root = tempfile.mkdtemp(prefix="shelfmetrics-stream-")
    inv = T.inventory(spark, tiny)
    late = inv.where(F.col("cal_dt") < dt.date(2022, 6, 1))
    early = inv.where(~(F.col("cal_dt") < dt.date(2022, 6, 1)) | F.col("cal_dt").isNull())
    src, out, ck = f"{root}/in", f"{root}/out", f"{root}/ck"
    early.coalesce(1).write.parquet(f"{root}/a")
    late.coalesce(1).write.parquet(f"{root}/b")
    move_parts(f"{root}/a", src)
    stockout_alerts.run(spark, src, out, ck)
    move_parts(f"{root}/b", src)
    stockout_alerts.run(spark, src, out, ck)
    assert_same_rows(stockout_alerts.current_alerts(spark, out), tiny, reference_sql.statement("streaming_stockout_alerts"))


def test_an_older_batch_completing_late_is_not_published(spark):
    root = tempfile.mkdtemp(prefix="shelfmetrics-stream-")
    t0 = dt.datetime(2024, 5, 15, 19, 0, tzinfo=dt.timezone.utc)
    tables = ["calendar", "inventory", "product", "sales", "store"]
    # Made-up listing: the batch of the 15th completes first, the 14th an hour later.
    newer = [(f"s3a://b/raw/{t}_2024-05-15.csv", 10, t0 + dt.timedelta(minutes=i)) for i, t in enumerate(tables)]
    older = [(f"s3a://b/raw/{t}_2024-05-14.csv", 10, t0 + dt.timedelta(hours=1, minutes=i)) for i, t in enumerate(tables)]
    src, out, ck = f"{root}/in", f"{root}/out", f"{root}/ck"
    published = []
    spark.createDataFrame(newer + older[:2], LANDING).coalesce(1).write.parquet(f"{root}/a")
    spark.createDataFrame(older[2:], LANDING).coalesce(1).write.parquet(f"{root}/b")
    move_parts(f"{root}/a", src)
    arrival_refresh.run(spark, src, out, ck, on_publish=lambda day, manifest: published.append(day))
    move_parts(f"{root}/b", src)
    arrival_refresh.run(spark, src, out, ck, on_publish=lambda day, manifest: published.append(day))
    got = {r["batch_dt"]: (r["completed_at"], r["published"]) for r in arrival_refresh.refresh_history(spark, out).collect()}
    assert got[dt.date(2024, 5, 15)] == (dt.datetime(2024, 5, 15, 19, 4), True)
    assert got[dt.date(2024, 5, 14)] == (dt.datetime(2024, 5, 15, 20, 4), False)
    assert published == ["2024-05-15"]


def test_a_completed_real_batch_runs_the_weekly_job(spark, tiny):
    from shelfmetrics.plans import export
    from shelfmetrics.sources.landing import list_landing
    from shelfmetrics.plans import versions

    root = tempfile.mkdtemp(prefix="shelfmetrics-refresh-")
    landing = f"{root}/landing"
    export.export_snapshot(spark, T.source_tables(spark, tiny), landing, "2023-12-30")
    listing = list_landing(spark, landing).select(F.concat(F.lit(landing + "/"), "path").alias("path"), "length", "modification_time")
    listing.coalesce(1).write.parquet(f"{root}/listing")
    out = f"{root}/published"
    arrival_refresh.run(spark, f"{root}/listing", f"{root}/log", f"{root}/ck", on_publish=arrival_refresh.weekly_job_trigger(spark, out))
    history = arrival_refresh.refresh_history(spark, f"{root}/log").collect()
    assert [(r["batch_dt"], r["published"]) for r in history] == [(dt.date(2023, 12, 30), True)]
    from shelfmetrics.operators.weekly import weekly_fact

    expected = weekly_fact(T.sales(spark, tiny), T.inventory(spark, tiny), T.calendar(spark, tiny))
    back = versions.read(spark, out, versions.current(spark, out), "weekly_fact")
    assert back.count() == expected.count()
    assert back.exceptAll(expected).count() == 0


def test_a_stop_neither_repeats_nor_skips_a_batch(spark, tiny, monkeypatch):
    from shelfmetrics.plans import export, versions, weekly_job
    from shelfmetrics.sources.landing import list_landing

    root = tempfile.mkdtemp(prefix="shelfmetrics-refresh-")
    landing, out, days = f"{root}/landing", f"{root}/published", T.export_dates(spark, tiny)[:2]
    for day in days:
        export.export_snapshot(spark, T.dated_tables(spark, tiny, day), landing, day, whole=True)
    listing = list_landing(spark, landing).select(F.concat(F.lit(landing + "/"), "path").alias("path"), "length", "modification_time")
    listing.coalesce(1).write.parquet(f"{root}/listing")
    publish, ran = weekly_job.publish_outputs, []
    monkeypatch.setattr(weekly_job, "publish_outputs", lambda *args, **more: ran.append(1) or publish(*args, **more))

    def start(stopped_at=None):
        with monkeypatch.context() as patch:
            if stopped_at:
                real, calls = getattr(versions, stopped_at), []

                def stops(*args, **more):
                    calls.append(1)
                    if len(calls) == 2:  # while the second batch is published
                        raise OSError("stopped here")
                    return real(*args, **more)

                patch.setattr(versions, stopped_at, stops)
            arrival_refresh.run(spark, f"{root}/listing", f"{root}/log", f"{root}/ck", on_publish=arrival_refresh.weekly_job_trigger(spark, out))

    labels = [day.isoformat() for day in days]
    for step, runs, seen in [("commit", 2, labels[0]), ("switch", 3, labels[1])]:
        try:
            start(step)
        except Exception as stop:
            assert "stopped here" in str(stop)
        assert len(ran) == runs and versions.current(spark, out).label == seen
    start()
    start()
    assert len(ran) == 3 and [v.label for v in versions.versions(spark, out)] == labels
    assert versions.current(spark, out).label == labels[1]
