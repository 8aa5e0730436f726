"""Typed source tables and their all-or-nothing bulk load from CSV snapshots.

Tables are created empty with the declared column types, including the
``varchar(n)`` lengths Spark enforces on insert and the calendar's NOT NULL
date. A load reads the snapshot as text, checks every rule in one pass, and
inserts only when no row breaks one; a header that does not list the
declared columns in order (case aside) rejects the file outright.
"""

from __future__ import annotations

import uuid

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from py4j.protocol import Py4JJavaError

from shelfmetrics.operators import validation
from shelfmetrics.schemas import NOT_NULL, SNAPSHOT_SCHEMAS, SNAPSHOT_TABLES, STRING_LIMITS
from shelfmetrics.sources.csv import read_csv_text

REJECTED_FOLDER = "_rejected"

LOAD_RESULT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("bad_rows", T.LongType()),
])


def column_ddl(table: str) -> str:
    """Declared column list of a source table in Spark SQL DDL."""
    parts = []
    limits = STRING_LIMITS.get(table, {})
    for f in SNAPSHOT_SCHEMAS[table].fields:
        if f.name in limits:
            sql_type = f"VARCHAR({limits[f.name]})"
        else:
            sql_type = f.dataType.simpleString().upper()
        not_null = " NOT NULL" if f.name in NOT_NULL.get(table, ()) else ""
        parts.append(f"`{f.name}` {sql_type}{not_null}")
    return ", ".join(parts)


def create_table(spark: SparkSession, table: str, location: str, prefix: str = "raw_") -> str:
    """Create (or replace) the empty typed table ``<prefix><table>`` below ``location``.

    Each creation takes a new folder, so the table starts empty even where an
    earlier one left its files.
    """
    name = f"{prefix}{table}"
    location = f"{location.rstrip('/')}/{uuid.uuid4().hex[:12]}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({column_ddl(table)}) USING parquet LOCATION '{location}'")
    return name


def _header_rejected(err: Exception) -> bool:
    return "CSV header does not conform to the schema" in str(err)


def load_table(spark: SparkSession, table: str, path: str, target: str) -> tuple[int, int]:
    """Load one CSV snapshot into ``target``; returns (rows loaded, bad rows)."""
    schema = SNAPSHOT_SCHEMAS[table]
    flagged = validation.flag_rows(read_csv_text(spark, path, schema), table, text_input=True)
    try:
        stats = flagged.agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.size("_violations") > 0).alias("bad")
        ).first()
    except (Py4JJavaError, PySparkException) as err:
        if _header_rejected(err):
            return 0, 0
        raise
    if stats["bad"] > 0:
        return 0, int(stats["bad"])
    typed = validation.clean_rows(flagged).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )
    typed.write.insertInto(target, overwrite=True)
    return int(stats["rows"]), 0


def rule_report(spark: SparkSession, table: str, path: str) -> DataFrame:
    """The rule each bad row of a snapshot breaks."""
    text = read_csv_text(spark, path, SNAPSHOT_SCHEMAS[table])
    return validation.violations(text, table, text_input=True)


def raw_table_load(spark: SparkSession, manifest: dict[str, str], location_root: str) -> DataFrame:
    """Create the five typed tables and load one batch of snapshots into them.

    For a rejected table, the rule that each bad row breaks is written below
    ``_rejected`` in ``location_root``.
    """
    rows = []
    for table in SNAPSHOT_TABLES:
        target = create_table(spark, table, f"{location_root}/{table}")
        loaded, bad = load_table(spark, table, manifest[table], target)
        if bad:
            rule_report(spark, table, manifest[table]).write.mode("overwrite").parquet(f"{location_root}/{REJECTED_FOLDER}/{table}")
        rows.append((table, loaded, bad))
    return spark.createDataFrame(rows, LOAD_RESULT)
