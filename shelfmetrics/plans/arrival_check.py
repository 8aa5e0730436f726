"""The daily arrival check: alert on an incomplete batch, trigger on a complete one.

The check itself is :func:`shelfmetrics.operators.arrivals.batch_arrival_check`
(five rows, one per table). This step turns its outcome into either the
alert text naming the missing tables or the JSON payload that starts the
weekly job. :func:`announce` logs the alert or writes the payload where the
scheduler picks it up.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfmetrics.operators.arrivals import batch_arrival_check
from shelfmetrics.sources import fs


@dataclass
class ArrivalOutcome:
    batch_dt: str
    ready: bool
    missing: list[str]
    manifest: dict[str, str]

    @property
    def alert(self) -> str | None:
        if self.ready:
            return None
        return f"Snapshot batch {self.batch_dt} is incomplete; missing tables: {', '.join(self.missing)}"

    @property
    def payload(self) -> str | None:
        return json.dumps({"conf": self.manifest}, sort_keys=True) if self.ready else None


def check_batch(landing: DataFrame, batch_dt: str | dt.date) -> ArrivalOutcome:
    """Evaluate one batch date; only its five result rows reach the driver."""
    return outcome(batch_arrival_check(landing, str(batch_dt)), batch_dt)


def outcome(checked: DataFrame, batch_dt: str | dt.date) -> ArrivalOutcome:
    """What the five rows of an arrival check mean for the batch."""
    day, rows = str(batch_dt), checked.collect()
    missing = sorted(r["table_name"] for r in rows if not r["arrived"])
    manifest = {r["table_name"]: r["url"] for r in rows if r["arrived"]}
    return ArrivalOutcome(day, not missing and len(rows) == 5, missing, manifest)


def announce(spark: SparkSession, found: ArrivalOutcome, folder: str) -> None:
    """Log the alert of an incomplete batch, or write a complete one's payload as ``<date>.json`` in ``folder``."""
    if found.alert:
        logging.getLogger(__name__).warning(found.alert)
    else:
        fs.mkdirs(spark, folder)
        fs.write_new(spark, f"{folder}/{found.batch_dt}.json", found.payload)
