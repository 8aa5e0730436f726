"""Run-date cut-offs applied by the daily export.

Facts are exported with an upper date bound only, so each export holds all
history up to the run date; dimensions are exported whole. The bound is a
plain comparison of the bare date column with a literal, which Spark pushes
into the Parquet scan as a filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _date(value: str | dt.date):
    return F.lit(value).cast("date") if isinstance(value, str) else F.lit(value)


def sales_as_of(sales: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Sales lines dated on or before ``as_of``; NULL and later dates drop out."""
    return sales.where(F.col("trans_dt") <= _date(as_of))


def inventory_as_of(inventory: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Stock snapshots dated on or before ``as_of``."""
    return inventory.where(F.col("cal_dt") <= _date(as_of))
