"""Size-capped CSV export: every file within its limit, every row exactly once (values invented for the tests)."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from shelfmetrics.plans import export
from shelfmetrics.schemas import SNAPSHOT_SCHEMAS
from shelfmetrics.session import work_dir
from shelfmetrics.sources import tables
from shelfmetrics.sources.csv import header_bytes, read_csv

DAY = "2022-06-30"


@pytest.fixture(scope="module")
def source(spark, data_root):
    found = tables.source_tables(spark, os.path.join(data_root, "sf0.001"))
    names = ["plain", "a,b", 'say "x"', "two\nlines", "", None, " outer ", "é" * 300, "\\", "x" * 900] * 30
    products = [(i, name, Decimal("1.50"), None, "B", 1, "active", 1, "C", 11, "S") for i, name in enumerate(names)]
    return {**found, "product": spark.createDataFrame(products, SNAPSHOT_SCHEMAS["product"]).repartition(3)}


def listed(path):
    """Sizes of the CSV files at a path of the shared folder, a file or a folder."""
    path = path.removeprefix("file:")
    files = [path] if os.path.isfile(path) else [os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")]
    return {f: os.path.getsize(f) for f in files}


@pytest.mark.parametrize("limit", [10**9, 60_000, 2_000])
def test_files_keep_the_limit_and_hold_every_row_once(spark, source, limit):
    root = work_dir(spark, "capped")
    small = {**source, "sales": source["sales"].limit(3000), "inventory": source["inventory"].limit(500)}
    out = {r["table_name"]: r for r in export.export_size_capped(spark, small, root, DAY, limit).collect()}
    frames = export.snapshot_rows(small, dt.date.fromisoformat(DAY))
    for name, df in frames.items():
        path = f"{root}/{name}_{DAY}.csv"
        sizes = listed(path)
        assert (out[name]["file_count"], out[name]["largest_file_bytes"]) == (len(sizes), max(sizes.values()))
        assert max(sizes.values()) <= limit
        total = sum(sizes.values()) - (len(sizes) - 1) * header_bytes(df)
        assert os.path.isfile(path.removeprefix("file:")) == (total <= limit)
        back = read_csv(spark, path, SNAPSHOT_SCHEMAS[name])
        assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))
        assert out[name]["row_count"] == df.count()
        if total > limit:  # at most one file of each task is less than half full
            assert len(sizes) <= 2 * total / (limit - header_bytes(df)) + df.rdd.getNumPartitions()


def test_a_later_export_replaces_files_by_folders_and_back(spark, source):
    root = work_dir(spark, "capped")
    for limit in (10**9, 2_000, 10**9):
        export.export_size_capped(spark, {**source, "sales": source["sales"].limit(0)}, root, DAY, limit)
        path = f"{root}/product_{DAY}.csv".removeprefix("file:")
        assert os.path.isfile(path) == (limit == 10**9)
        assert read_csv(spark, path, SNAPSHOT_SCHEMAS["product"]).count() == source["product"].count()
        assert read_csv(spark, f"{root}/sales_{DAY}.csv", SNAPSHOT_SCHEMAS["sales"]).count() == 0
    assert not [f for f in os.listdir(root.removeprefix("file:")) if "inprogress" in f]


def test_a_row_above_the_limit_exports_nothing(spark, source):
    root = work_dir(spark, "capped")
    with pytest.raises(ValueError, match="product has a row of"):
        export.export_size_capped(spark, source, root, DAY, 800)
    assert not os.path.exists(root.removeprefix("file:"))
