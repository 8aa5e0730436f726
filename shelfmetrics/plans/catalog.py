"""Serving the published outputs: catalog tables, session views, analyst SQL."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import StringType

from shelfmetrics.operators import daily as DL
from shelfmetrics.operators import dimensions as D
from shelfmetrics.plans.weekly_job import OUTPUTS, Published
from shelfmetrics.sources import fs
from shelfmetrics.sources.parquet import PARTITION_COLUMN, PARTITION_TYPE, TOKEN_PATTERN, shared_listing, stored_schema, value_column


def discover_outputs(spark: SparkSession, root: str) -> Published:
    """What the tables in the folders below ``root`` look like, from their files alone.

    One file of each table is opened: its schema lists the columns, and the metadata
    of the first tells the partition column and its type. Tables of other writers are
    left to Spark's own discovery. Hidden folders and those without table files are
    passed over.
    """
    found = Published({}, {}, {})
    for name in fs.list_folders(spark, root):
        path = f"{root.rstrip('/')}/{name}"
        sample = None if name.startswith(("_", ".")) else fs.first_file(spark, path, ".parquet")
        if sample is None:
            continue
        fields = spark.read.parquet(sample).schema.fields
        by = fields[0].metadata.get(PARTITION_COLUMN)
        if by:
            stated = T.StructField(by, T.StructType.fromDDL(f"`v` {fields[0].metadata[PARTITION_TYPE]}")["v"].dataType)
            fields = [*(f for f in fields if f.name != value_column(by)), stated]
        else:
            fields = spark.read.parquet(path).schema.fields
            folders = [part.partition("=")[0] for part in sample.split("/") if "=" in part]
            by = next((f.name for f in fields if f.name in folders), None)
        found.paths[name], found.partition_columns[name] = path, by
        found.schemas[name] = T.StructType([T.StructField(f.name, f.dataType) for f in fields])
    return found


def column_report(spark: SparkSession, published: Published, names: dict[str, str]) -> DataFrame:
    """Per registered table and column: its type, whether it partitions the table, and its values that are not NULL."""
    reports = []
    for out, name in names.items():
        fields, by = published.schemas[out].fields, published.partition_columns[out]
        counts = spark.table(name).agg(*[F.count(f"`{f.name}`").alias(f"n{i}") for i, f in enumerate(fields)])
        columns = [F.struct(F.lit(f.name.lower()), F.lit(f.dataType.simpleString()), F.lit(f.name == by), F.col(f"n{i}").alias("n")) for i, f in enumerate(fields)]
        reports.append(counts.select(F.lit(out), F.inline(F.array(*columns))).toDF("table_name", "column_name", "data_type", "is_partition", "value_count"))
    schema = "table_name string, column_name string, data_type string, is_partition boolean, value_count bigint"
    return reduce(DataFrame.unionByName, reports) if reports else spark.createDataFrame([], schema)


def catalog_outputs(spark: SparkSession, published: Published, prefix: str = "") -> dict[str, str]:
    """Register the published folders under ``prefix`` and their output name.

    Each folder becomes a partitioned table, whose partition folders are
    recovered so every published partition is visible at once. Where folder
    names cannot carry every value (strings that are long or empty), that
    table is named ``<name>_files`` and the name itself is a view with exact
    values. Returns output name -> registered name.
    """
    names = {}
    for out in published.schemas:
        names[out] = f"{prefix}{out}"
        by = published.partition_columns[out]
        if by is None:
            spark.sql(f"DROP TABLE IF EXISTS {names[out]}")
            spark.catalog.createTable(names[out], published.paths[out], "parquet", published.schemas[out])
            continue
        exact_view = isinstance(published.schemas[out][by].dataType, StringType)
        table = f"{names[out]}_files" if exact_view else names[out]
        schema = stored_schema(published.schemas[out], by)
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(
            f"CREATE TABLE {table} ({cols}) USING parquet PARTITIONED BY (`{by}`) LOCATION '{published.paths[out]}'"
        )
        spark.catalog.recoverPartitions(table)
        with shared_listing(spark):  # the session remembers the files found for this first row
            spark.table(table).isEmpty()
        if exact_view:
            spark.sql(f"CREATE OR REPLACE VIEW {names[out]} AS {exact_values_sql(table, published.schemas[out].fieldNames(), by)}")
    return names


def exact_values_sql(table: str, columns: list[str], by: str) -> str:
    """Rows of a partitioned table with the exact values of its string partition column.

    Rows whose folder carries the value itself are kept apart from the few
    whose folder has a token instead. A filter on the column thus prunes
    folders for the former, and only folders that can be tokens are opened
    for the latter.
    """
    exact = value_column(by)

    def rows(value: str) -> str:
        return ", ".join(f"`{value}` AS `{c}`" if c == by else f"`{c}`" for c in columns)

    return (
        f"SELECT {rows(by)} FROM {table} WHERE `{exact}` IS NULL "
        f"UNION ALL SELECT {rows(exact)} FROM {table} WHERE `{exact}` IS NOT NULL AND `{by}` LIKE '{TOKEN_PATTERN}'"
    )


def output_catalog_report(spark: SparkSession, published: Published, names: dict[str, str]) -> DataFrame:
    """Per registered output: partition column, partition count and visible rows."""
    parts = []
    for out in OUTPUTS:
        by = published.partition_columns[out]
        df = spark.table(names[out])
        parts.append(
            df.agg(
                (F.count_distinct(by) + F.max(F.col(by).isNull().cast("int"))).cast("bigint").alias("partition_count"),
                F.count(F.lit(1)).alias("row_count"),
            ).select(
                F.lit(out).alias("table_name"),
                F.lit(by).alias("partition_column"),
                F.coalesce("partition_count", F.lit(0)).cast("bigint").alias("partition_count"),
                "row_count",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def register_session_views(spark: SparkSession, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The eleven SQL names the weekly query is written against.

    Source tables under their short names, the three dimensions, and the
    three daily staging tables. Registering again replaces a name.
    """
    daily_sales = DL.daily_sales(tables["sales"])
    daily_inventory = DL.daily_inventory(tables["inventory"])
    views = {
        "sales": tables["sales"],
        "inventory": tables["inventory"],
        "store": tables["store"],
        "product": tables["product"],
        "calendar": tables["calendar"],
        "store_dim": D.store_dim(tables["store"]),
        "product_dim": D.product_dim(tables["product"]),
        "calendar_dim": D.calendar_dim(tables["calendar"]),
        "daily_sale_stg_df": daily_sales,
        "daily_inventory_stg_df": daily_inventory,
        "final_daily_sale_stg_df": DL.daily_fact(daily_sales, daily_inventory),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """Rows a query over each registered name returns, in one job."""
    parts = [
        spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("view_name"), "row_count")
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


def query_outputs(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run analyst SQL over the registered outputs with named parameters.

    Predicates on the partition columns (``cal_dt``, ``cntry_cd``,
    ``prod_name``, ``week_num``) prune folders before any file is opened.
    """
    return spark.sql(sql, args=args or {})


def fact_date_slice(
    fact: DataFrame, store_dim: DataFrame, from_dt: str | dt.date, to_dt: str | dt.date, country: str
) -> DataFrame:
    """One country's weekly revenue, units and closing stock over a date range.

    The range predicate is on the fact's partition column, so only the
    folders inside it are read.
    """
    lo, hi = F.lit(str(from_dt)).cast("date"), F.lit(str(to_dt)).cast("date")
    f = fact.where((F.col("cal_dt") >= lo) & (F.col("cal_dt") <= hi)).select(
        "cal_dt", "store_key", "total_sales_amt", "total_sales_qty", "eow_stock_on_hand_qty"
    )
    stores = store_dim.where(F.col("cntry_cd") == F.lit(country)).distinct().select("store_key")
    return (
        f.join(stores, "store_key")
        .groupBy("cal_dt")
        .agg(
            F.sum("total_sales_amt").cast("decimal(38,2)").alias("revenue"),
            F.sum("total_sales_qty").cast("decimal(38,2)").alias("units"),
            F.sum("eow_stock_on_hand_qty").cast("decimal(38,2)").alias("closing_stock"),
        )
    )
