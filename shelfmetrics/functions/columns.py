"""Small column helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Unrounded double ratio, NULL on a zero or NULL divisor."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def flag01(c: str | Column) -> Column:
    """1 when non-zero, 0 when zero, NULL when NULL."""
    c = col(c)
    return F.when(c.isNull(), F.lit(None).cast("int")).when(c != 0, F.lit(1)).otherwise(F.lit(0))


def all_not_null(*names: str) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return cond


def business_year(yr_wk_num: str | Column = "yr_wk_num") -> Column:
    """The business year of a ``yyyyww`` week number."""
    return F.floor(col(yr_wk_num) / 100).cast("int")


def fail_when(condition: Column, message: Column) -> Column:
    """A filter predicate that is always true but aborts the job on ``condition``.

    The check runs inside the tasks that already scan the data, so guarding a
    result costs no extra pass and no driver-side collection.
    """
    return F.when(condition, F.raise_error(message)).otherwise(F.lit(True))
