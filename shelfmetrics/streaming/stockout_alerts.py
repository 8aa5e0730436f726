"""Out-of-stock alerts from a stream of stock snapshots.

An item raises an alert on a snapshot date when it is flagged out of stock
and its previous snapshot was not. Snapshots may arrive late, so each item
keeps its snapshot history (one entry per date, bounded by the calendar) in
state; when new snapshots arrive, the item's alerts are recomputed and its
full alert list is emitted, replacing the previous list in the sink.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfmetrics.schemas import INVENTORY
from shelfmetrics.streaming import changelog

ALERTS = T.StructType([
    T.StructField("store_key", T.LongType()),
    T.StructField("prod_key", T.LongType()),
    T.StructField("alert_dt", T.DateType()),
    T.StructField("prev_snapshot_dt", T.DateType()),
])
STATE = T.StructType([
    T.StructField("dates", T.ArrayType(T.IntegerType())),
    T.StructField("flags", T.ArrayType(T.IntegerType())),
])
KEYS = ["store_key", "prod_key"]
_EPOCH = pd.Timestamp("1970-01-01")


def alerts_from_history(days: list[int], flags: list[int]) -> list[tuple[int, int | None]]:
    """(alert day, previous snapshot day) for a date-sorted snapshot history.

    Flags are 1 (out), 0 (in) or -1 (unknown); an alert needs flag 1 and a
    previous snapshot that was not out (or none).
    """
    out = []
    prev_day, prev_flag = None, None
    for d, f in zip(days, flags):
        if f == 1 and prev_flag != 1:
            out.append((d, prev_day))
        prev_day, prev_flag = d, f
    return out


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    history: dict[int, int] = {}
    if state.exists:
        dates, flags = state.get
        history = dict(zip(dates, flags))
    for pdf in batches:
        days = (pd.to_datetime(pdf["cal_dt"]) - _EPOCH).dt.days.astype(int)
        flags = pdf["flag"].fillna(-1).astype(int)
        for d, f in zip(days, flags):
            history[d] = max(history.get(d, f), f)
    ordered = sorted(history)
    flags_sorted = [history[d] for d in ordered]
    state.update((ordered, flags_sorted))
    alerts = alerts_from_history(ordered, flags_sorted)
    store_key, prod_key = key
    if alerts:
        frame = pd.DataFrame({
            "store_key": store_key,
            "prod_key": prod_key,
            "alert_dt": [(_EPOCH + pd.Timedelta(days=a)).date() for a, _ in alerts],
            "prev_snapshot_dt": [None if p is None else (_EPOCH + pd.Timedelta(days=p)).date() for _, p in alerts],
        })
    else:
        # An empty marker row: the item currently has no alerts.
        frame = pd.DataFrame({"store_key": [store_key], "prod_key": [prod_key], "alert_dt": [None], "prev_snapshot_dt": [None]})
    yield frame


def snapshot_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(INVENTORY).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def alert_updates(snapshots: DataFrame) -> DataFrame:
    rows = snapshots.where(F.col("cal_dt").isNotNull() & F.col("store_key").isNotNull() & F.col("prod_key").isNotNull())
    flag = F.when(F.col("out_of_stock_flg").isNull(), F.lit(None)).when(F.col("out_of_stock_flg") != 0, 1).otherwise(0)
    slim = rows.select(*KEYS, "cal_dt", flag.cast("int").alias("flag"))
    return slim.groupBy(*KEYS).applyInPandasWithState(
        _update, ALERTS, STATE, "update", GroupStateTimeout.NoTimeout
    )


def run(
    spark: SparkSession,
    folder: str,
    output: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    updates = alert_updates(snapshot_stream(spark, folder, pattern, max_files_per_trigger))
    query = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: changelog.write_batch(df, batch_id, output, KEYS))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_alerts(spark: SparkSession, output: str) -> DataFrame:
    return changelog.latest(spark, output, ALERTS, KEYS).where(F.col("alert_dt").isNotNull())
