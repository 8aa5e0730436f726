"""Running positions and totals along a sort order, without single-task windows.

A window ``ORDER BY`` over a whole table (or over one very large group) runs
in a single task. Here the rows are instead range-partitioned by a global
sort, which spreads even one huge group over many tasks; each task's totals
per group form a small table whose prefix sums give every task its starting
offsets; and a window confined to (task, group) finishes the running sums.
The sorted rows are written to the shared checkpoint folder so that both
passes see the same partitioning, and the lineage is cut against executor
loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmetrics.session import materialize


def dense_rank_within(df: DataFrame, group_cols: list[str], value: str, descending: bool = True) -> DataFrame:
    """``df`` plus ``dense_rank``: 1 for the greatest (or least) ``value`` of its group.

    Equal values share a rank and the next distinct value takes the next
    integer. Ranks are positions among the group's distinct values, found
    with :func:`running_totals`, so one very large group is ranked by many
    tasks; the ranks then join back to the rows.
    """
    distinct_values = df.select(*group_cols, value).where(F.col(value).isNotNull()).distinct()
    order = F.col(value).desc() if descending else F.col(value).asc()
    ranked = running_totals(distinct_values, group_cols, [order], {}).select(
        *[F.col(g).alias(f"_k_{g}") for g in group_cols], F.col(value).alias("_k_value"), F.col("_pos").cast("int").alias("dense_rank")
    )
    cond = [df[g].eqNullSafe(ranked[f"_k_{g}"]) for g in group_cols] + [df[value] == ranked["_k_value"]]
    return df.join(ranked, cond, "left").select(*df.columns, "dense_rank")


def running_totals(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    measures: dict[str, Column],
) -> DataFrame:
    """``df`` plus, per group and in sort order, ``_pos`` (1, 2, ...), ``_group_rows``
    and for each measure ``name`` its running sum ``name`` and group total ``name_total``.

    ``order_cols`` must make the order total within a group (add a unique key
    as the last tie-breaker) so the result is deterministic.
    """
    names = ["_pos", *measures]
    values = {"_pos": F.lit(1).cast("bigint"), **measures}
    data = df.select("*", *[values[n].alias(f"_v_{n}") for n in names])
    ordered = data.orderBy(*[F.col(g) for g in group_cols], *order_cols)
    tagged = materialize(ordered.withColumn("_part", F.spark_partition_id()), "sorted")

    per_task = tagged.groupBy("_part", *group_cols).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in names])
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    offsets = per_task.select(
        "_part",
        *group_cols,
        *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in names],
        *[F.sum(f"_t_{n}").over(whole).alias(f"_g_{n}") for n in names],
    )
    # Group keys may be NULL (a NULL store is a stratum of its own): join null-safely.
    o = offsets.select(
        *[F.col(c).alias(f"_k_{c}") for c in ["_part", *group_cols]],
        *[c for c in offsets.columns if c.startswith(("_o_", "_g_"))],
    )
    cond = [tagged["_part"] == o["_k__part"]] + [tagged[g].eqNullSafe(o[f"_k_{g}"]) for g in group_cols]
    joined = tagged.join(o, cond)
    upto = Window.partitionBy("_part", *group_cols).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.select(
        *df.columns,
        *[(F.col(f"_o_{n}") + F.sum(f"_v_{n}").over(upto)).alias(n) for n in names],
        F.col("_g__pos").alias("_group_rows"),
        *[F.col(f"_g_{n}").alias(f"{n}_total") for n in measures],
    )
    return out
