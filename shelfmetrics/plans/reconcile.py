"""The audit after a weekly run: published source rows against the weekly fact's totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ReconciliationAlert(RuntimeError):
    """The weekly fact's totals differ from what its sources published."""


def check_published(outcomes: DataFrame, weekly_fact: DataFrame) -> None:
    """Raise an alert unless units and revenue of the published lines equal the weekly fact's."""
    published = outcomes.where("source_table = 'sales_txn' AND outcome = 'published'")
    want = published.agg(F.sum("sales_qty"), F.sum("sales_amt")).first()
    got = weekly_fact.agg(F.sum("total_sales_qty"), F.sum("total_sales_amt")).first()
    if tuple(want) != tuple(got):
        raise ReconciliationAlert(f"published lines hold {want[0]} units and {want[1]} revenue, the weekly fact {got[0]} and {got[1]}")
