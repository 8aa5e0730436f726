"""Parquet source tables of the retail system.

A table set is a folder holding one Parquet dataset per table, named after
the source system (``sales_txn.parquet``, ``inventory_snap.parquet``, ...).
Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmetrics.sources import fs

SALES = "sales_txn"
POSTINGS = "sales_postings"
INVENTORY = "inventory_snap"
STORES = "stores"
PRODUCTS = "products"
CALENDAR = "calendar_days"
LANDING = "landing_files"
DATED = ("dated_sales", "dated_inventory", "dated_stores", "dated_products")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a table-set folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_source(spark: SparkSession, folder: str, name: str) -> str:
    """The path from which a stream reads one table, a folder of part files or a single file.

    A stream takes folders only; a pattern that matches just the one file stands for it.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    return path if fs.is_folder(spark, path) else f"{path[:-1]}[t]"


def sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SALES)


def postings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, POSTINGS)


def inventory(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, INVENTORY)


def stores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STORES)


def products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PRODUCTS)


def calendar(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CALENDAR)


def landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LANDING)


def export_dates(spark: SparkSession, folder: str, names: tuple[str, ...] = DATED) -> list[dt.date]:
    """Dates, in order, of the whole exports that all the named dated tables hold."""
    held = [{r[0] for r in read_table(spark, folder, name).select("batch_dt").distinct().collect()} for name in names]
    return sorted(set.intersection(*held))


def dated_tables(spark: SparkSession, folder: str, day: dt.date) -> dict[str, DataFrame]:
    """The five tables as one dated export holds them; all exports share the calendar."""
    dated = {short: read_table(spark, folder, name) for short, name in zip(("sales", "inventory", "store", "product"), DATED)}
    return {short: df.where(F.col("batch_dt") == F.lit(day)).drop("batch_dt") for short, df in dated.items()} | {"calendar": calendar(spark, folder)}


def source_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five retail tables keyed by their short snapshot name."""
    return {
        "sales": sales(spark, folder),
        "inventory": inventory(spark, folder),
        "store": stores(spark, folder),
        "product": products(spark, folder),
        "calendar": calendar(spark, folder),
    }
