"""Published outputs read through SQL: exact values and pruned folders (rows invented for the tests)."""

import datetime as dt
import tempfile

from shelfmetrics.operators.dimensions import PARTITION_COLUMNS
from shelfmetrics.plans.catalog import catalog_outputs
from shelfmetrics.plans.weekly_job import Published
from shelfmetrics.sources.parquet import write_partitioned

LONG_NAME = "Kettle Ridge " * 34 + "glass cleaner"
# The last one only looks like a folder token.
NAMES = ["Gala Apples", LONG_NAME, "", None, "it's 50% a/b", "soap~0123456789abcdef"]


def published(spark) -> Published:
    root = tempfile.mkdtemp(prefix="shelfmetrics-catalog-")
    frames = {
        "weekly_fact": spark.createDataFrame([(1, dt.date(2023, 1, 7), 5)], "store_key long, cal_dt date, units int"),
        "store_dim": spark.createDataFrame([(1, "CA", "x"), (2, "", "y"), (3, None, "z")], "store_key long, cntry_cd string, city string"),
        "product_dim": spark.createDataFrame([(k, n, "c") for k, n in enumerate(NAMES)], "prod_key long, prod_name string, category_name string"),
        "calendar_dim": spark.createDataFrame([(dt.date(2023, 1, 7), 1)], "cal_dt date, week_num int"),
    }
    out = Published(paths={name: f"{root}/{name}" for name in frames}, schemas={name: df.schema for name, df in frames.items()})
    for name, df in frames.items():
        write_partitioned(df, out.paths[name], PARTITION_COLUMNS[name])
    return out


def test_sql_returns_exact_values_and_prunes_folders(spark):
    tables = published(spark)
    for _ in range(2):  # registering again replaces the names
        names = catalog_outputs(spark, tables, prefix="exact_")
    got = spark.table(names["product_dim"])
    assert got.columns == ["prod_key", "prod_name", "category_name"]
    assert sorted((r["prod_key"], r["prod_name"]) for r in got.collect()) == list(enumerate(NAMES))
    assert [r["store_key"] for r in spark.sql(f"SELECT store_key FROM {names['store_dim']} WHERE cntry_cd = ''").collect()] == [2]
    for key, name in enumerate(NAMES):
        if name is not None:
            found = spark.sql(f"SELECT prod_key FROM {names['product_dim']} WHERE prod_name = :name", args={"name": name})
            assert [r["prod_key"] for r in found.collect()] == [key]
    one = spark.sql(f"SELECT prod_key FROM {names['product_dim']} WHERE prod_name = 'Gala Apples'")
    plan = one._jdf.queryExecution().executedPlan().toString()
    filters = [line.split("PartitionFilters: [")[1].split("]")[0] for line in plan.splitlines() if "PartitionFilters: [" in line]
    assert any("Gala Apples" in f for f in filters) and all("prod_name" in f for f in filters)


def test_tasks_list_many_folders_each(spark):
    folders = 5 * spark.sparkContext.defaultParallelism + 40
    products = spark.range(folders).selectExpr("id AS prod_key", "concat('item ', id) AS prod_name")
    out = Published({"product_dim": tempfile.mkdtemp(prefix="shelfmetrics-catalog-")}, {"product_dim": "prod_name"}, {"product_dim": products.schema})
    write_partitioned(products, out.paths["product_dim"], "prod_name", small_folders=True)
    sc, status = spark.sparkContext, spark.sparkContext.statusTracker()
    sc.setJobGroup("listing", "read a table of many folders")
    try:
        assert spark.table(catalog_outputs(spark, out, prefix="listed_")["product_dim"]).count() == folders
        assert out.read(spark, "product_dim").count() == folders
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stages = [status.getStageInfo(s) for j in status.getJobIdsForGroup("listing") for s in status.getJobInfo(j).stageIds]
    assert stages and max(s.numTasks for s in stages if s) < folders
