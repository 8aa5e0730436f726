"""Versions of published outputs, incremental change feeds and discovery (rows invented for the tests)."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfmetrics.operators.weekly import WEEKLY_KEY, weekly_fact
from shelfmetrics.plans import catalog, change_feed, versions, weekly_job
from shelfmetrics.schemas import CALENDAR, INVENTORY, SALES
from shelfmetrics.session import work_dir
from shelfmetrics.sources import tables as T


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture
def batches(spark, tiny):
    days = T.export_dates(spark, tiny)
    return {day.isoformat(): T.dated_tables(spark, tiny, day) for day in days[:3]}


def test_readers_see_one_version_whatever_step_fails(spark, batches, monkeypatch):
    root, (first, second, third) = work_dir(spark, "versions"), batches
    one = versions.publish_batch(spark, root, first, batches[first])
    seen = {name: rows(versions.read(spark, root, one, name)) for name in weekly_job.OUTPUTS}
    expected = weekly_fact(*[batches[first][t] for t in ("sales", "inventory", "calendar")])
    assert seen["weekly_fact"] == rows(expected)

    def fails(*args, **kwargs):
        raise OSError("stopped here")

    for module, step in [(weekly_job, "publish_outputs"), (versions, "commit"), (versions, "switch")]:
        with monkeypatch.context() as patch:
            patch.setattr(module, step, fails)
            with pytest.raises(OSError):
                versions.publish_batch(spark, root, second, batches[second])
        now = versions.current(spark, root)
        assert now == one and {name: rows(versions.read(spark, root, now, name)) for name in seen} == seen

    runs = []
    monkeypatch.setattr(weekly_job, "publish_outputs", lambda *args, run=weekly_job.publish_outputs, **more: runs.append(1) or run(*args, **more))
    two = versions.publish_batch(spark, root, second, batches[second])
    assert not runs and versions.current(spark, root) == two  # the version was complete, only the switch was missing
    assert versions.publish_batch(spark, root, second, batches[second]) == two and not runs
    versions.publish_batch(spark, root, "2000-01-01", batches[first])
    assert versions.current(spark, root) == two  # an older batch does not replace a newer one

    bad = {**batches[third], "inventory": batches[third]["inventory"].unionByName(batches[third]["inventory"].withColumn("waste_qty", F.lit(Decimal("77.25")).cast("decimal(38,2)")))}
    with pytest.raises(weekly_job.UnfitSnapshot, match="differing inventory snapshots"):
        versions.publish_batch(spark, root, third, bad)
    assert versions.current(spark, root) == two and len(versions.versions(spark, root)) == 3
    assert versions.roll_back(spark, root) == one
    versions.publish_batch(spark, root, second, batches[second])
    assert versions.current(spark, root) == one  # a withdrawn version does not come back
    assert versions.roll_back(spark, root) == one  # there is none before


def day(n):
    return dt.date(2023, 1, 1) + dt.timedelta(days=n)


def sale(n, store, prod, qty, amt):
    return (1, prod, store, None if n is None else day(n), 900, Decimal(qty), Decimal(1), None if amt is None else Decimal(amt), None, Decimal(1), None, None)


def stock(n, store, prod, qty):
    return (day(n), store, prod, Decimal(qty), None, int(qty == 0), None, False, None)


def test_changed_rows_applied_in_order_give_the_fact(spark):
    calendar = spark.createDataFrame([(day(n), "RETAIL", "1", "d", 2023, 1 + n // 7, 202301 + n // 7, 1, 202301, 1, 20231) for n in range(28)], CALENDAR)
    rng, root = random.Random(2), work_dir(spark, "feed")
    sales = [sale(rng.randrange(28), rng.randrange(2), rng.randrange(3), 2, 5) for _ in range(40)] + [sale(None, 1, 1, 1, 1), sale(90, 1, 1, 1, 1)]
    stocks = [stock(n, s, 1, rng.randrange(3)) for n in range(0, 28, 5) for s in range(2)]
    exports = [(list(sales), list(stocks))]
    exports.append((rng.sample(sales, len(sales)), stocks + stocks[:3]))  # the same rows in another order, some snapshots twice
    exports.append((sales[3:] + [sale(2, 5, 5, 1, 9), sale(3, 0, 1, 2, None)], [stock(0, 0, 1, 50), *stocks[2:]]))
    exports.append((exports[-1][0], exports[-1][1] + [stock(5, 0, 1, 99)]))  # contradicts another snapshot
    exports.append(([s for s in sales if s[2] == 0], stocks[4:]))
    applied, made = {}, []
    for i, (lines, snapshots) in enumerate(exports):
        own = spark.createDataFrame(lines, SALES), spark.createDataFrame(snapshots, INVENTORY), calendar
        if i == 3:
            with pytest.raises(weekly_job.UnfitSnapshot):
                change_feed.take_export(spark, root, str(i), *own)
            continue
        before = versions.current(spark, root)
        made.append(change_feed.take_export(spark, root, str(i), *own))
        expected = weekly_fact(*own)
        now = versions.current(spark, root)
        assert rows(versions.read(spark, root, now, "weekly_fact")) == rows(expected)
        if made[-1]:
            for r in versions.read(spark, root, now, "changes").collect():
                key = tuple(r[c] for c in WEEKLY_KEY)
                assert (r["change"] == "inserted") == (key not in applied) and applied.get(key) == r["before"] != r["after"]
                applied[key] = r["after"]
                if r["change"] == "deleted":
                    del applied[key]
        assert sorted(map(str, applied.values())) == rows(expected)
        if i == 2:  # weeks without a difference keep their files
            old, new = (set(v.outputs["weekly_fact"].folders) for v in (before, now))
            assert {f.split("/")[1] for f in new if f.split("/")[0] == before.outputs["weekly_fact"].folders[0]} and old != new
    assert [m is None for m in made] == [False, True, False, False]


def test_tables_are_found_from_their_folder_alone(spark):
    root = work_dir(spark, "found")
    frames = {
        "codes": (spark.createDataFrame([(1, "007", None), (2, "", Decimal("1.50")), (3, None, None), (4, " x" * 90, None)], "k int, code string, amount decimal(38,2)"), "code"),
        "numbers": (spark.createDataFrame([(5, "a"), (6, None)], "n bigint, t string"), "n"),
        "days": (spark.createDataFrame([(dt.date(2023, 1, 7), 1.5)], "d date, v double"), "d"),
    }
    from shelfmetrics.sources.parquet import write_partitioned

    for name, (df, by) in frames.items():
        write_partitioned(df, f"{root}/{name}", by)
    spark.range(3).write.parquet(f"{root}/plain")
    for skipped in ("empty", "_hidden"):
        os.makedirs(f"{root}/{skipped}".removeprefix("file:"))
    session = spark.newSession()
    found = catalog.discover_outputs(session, root)
    names = catalog.catalog_outputs(session, found, prefix="found_")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in catalog.column_report(session, found, names).collect()}
    assert got == {
        ("codes", "k"): ("int", False, 4), ("codes", "code"): ("string", True, 3), ("codes", "amount"): ("decimal(38,2)", False, 1),
        ("numbers", "n"): ("bigint", True, 2), ("numbers", "t"): ("string", False, 1),
        ("days", "d"): ("date", True, 1), ("days", "v"): ("double", False, 1), ("plain", "id"): ("bigint", False, 3),
    }
    assert sorted(r["k"] for r in session.sql("SELECT k FROM found_codes WHERE code = '' OR code = '007'").collect()) == [1, 2]
    write_partitioned(spark.createDataFrame([(7, "b")], "n bigint, t string"), f"{root}/more", "n")
    again = catalog.discover_outputs(session, root)
    assert "more" in catalog.catalog_outputs(session, again, prefix="found_")
