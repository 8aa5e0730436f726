"""The landing area where dated snapshot files arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfmetrics.schemas import LANDING
from shelfmetrics.sources import fs


def list_landing(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root``: path relative to it, size and modification time.

    Folders give no row; markers such as ``_SUCCESS`` and zero-byte files are
    listed like other files. No file content is read. The listing itself is
    file-system metadata, which Spark's own file sources also gather on the
    driver.
    """
    base = fs.qualified(spark, root).rstrip("/") + "/"
    rows = []
    for path, length, millis in fs.list_files(spark, root):
        rel = path[len(base):] if path.startswith(base) else path
        when = dt.datetime.fromtimestamp(millis / 1000.0, tz=dt.timezone.utc)
        rows.append((rel, length, when))
    return spark.createDataFrame(rows, LANDING)
