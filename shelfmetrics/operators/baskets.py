"""Market-basket analysis: frequent product pairs and their affinity groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmetrics.functions.columns import ratio
from shelfmetrics.session import materialize


# Parts that each transaction's pairs are split into, whatever its size.
PAIR_PARTS = 4


def transaction_items(sales: DataFrame) -> DataFrame:
    """Distinct (transaction, product) of lines with positive quantity; lines without a transaction belong to none."""
    known = F.col("trans_id").isNotNull() & F.col("prod_key").isNotNull()
    return sales.where(known & (F.col("sales_qty") > 0)).select("trans_id", "prod_key").distinct()


def frequent_product_pairs(sales: DataFrame, min_count: int = 20, parts: int = PAIR_PARTS) -> DataFrame:
    """Product pairs bought together in at least ``min_count`` transactions.

    A pair can only reach ``min_count`` if each product does, so baskets are
    first cut down to their frequent products (the Apriori property) and
    written once for the passes that follow. Pairs come from a self-join on
    the transaction, with map-side partial counts. Each basket's first
    products are dealt to ``parts`` keys by a hash of the product, and its
    second products stand under all of them, so the pairs of one very large
    basket are formed by several tasks.
    """
    items = materialize(transaction_items(sales), "transaction_items")
    n_tx = items.select(F.count_distinct("trans_id")).scalar()
    support = items.groupBy("prod_key").agg(F.count(F.lit(1)).alias("n"))
    frequent = support.where(F.col("n") >= min_count)
    kept = items.join(frequent.select("prod_key"), "prod_key", "left_semi")
    part = F.pmod(F.hash("prod_key"), F.lit(parts))
    a = kept.select("trans_id", F.col("prod_key").alias("prod_a"), part.alias("part"))
    b = kept.select("trans_id", F.col("prod_key").alias("prod_b"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    pairs = (
        a.join(b, ["trans_id", "part"])
        .where(F.col("prod_a") < F.col("prod_b"))
        .groupBy("prod_a", "prod_b")
        .agg(F.count(F.lit(1)).alias("pair_count"))
        .where(F.col("pair_count") >= min_count)
    )
    return _pair_measures(pairs, frequent, n_tx)


def _pair_measures(pairs: DataFrame, frequent: DataFrame, n_tx) -> DataFrame:
    """Support, confidences and lift of counted pairs."""
    na = frequent.select(F.col("prod_key").alias("prod_a"), F.col("n").alias("n_a"))
    nb = frequent.select(F.col("prod_key").alias("prod_b"), F.col("n").alias("n_b"))
    return pairs.join(na, "prod_a").join(nb, "prod_b").select(
        "prod_a",
        "prod_b",
        "pair_count",
        (F.col("pair_count").cast("double") / n_tx.cast("double")).alias("support"),
        ratio("pair_count", "n_a").alias("confidence_ab"),
        ratio("pair_count", "n_b").alias("confidence_ba"),
        (F.col("pair_count").cast("double") * n_tx.cast("double") / (F.col("n_a").cast("double") * F.col("n_b").cast("double"))).alias("lift"),
    )


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label each vertex with the least vertex id of its connected component.

    Min-label propagation over the undirected edges: each round a vertex
    takes the least label among itself and its neighbours, then jumps to its
    label's label (pointer jumping, which shortens long chains to a few
    rounds), until no label changes. Labels are always vertices of the same
    component and never increase, so the fixpoint is the component minimum.
    Each round is two joins and an aggregation; the labels are written to the
    shared checkpoint folder every round so the lineage stays short.
    """
    undirected = edges.select(F.col(src).alias("v"), F.col(dst).alias("u")).unionByName(
        edges.select(F.col(dst).alias("v"), F.col(src).alias("u"))
    ).distinct()
    undirected = materialize(undirected, "pair_edges")
    labels = materialize(undirected.select("v").distinct().select("v", F.col("v").alias("label")), "labels")
    while True:
        proposals = undirected.join(labels.withColumnRenamed("v", "u"), "u").select("v", "label")
        spread = labels.unionByName(proposals).groupBy("v").agg(F.min("label").alias("label"))
        hop = spread.select(F.col("v").alias("label"), F.col("label").alias("_via"))
        jumped = spread.join(hop, "label", "left").select("v", F.least("label", F.coalesce("_via", "label")).alias("label"))
        new = materialize(jumped, "labels")
        changed = new.join(labels.withColumnRenamed("label", "old"), "v").where(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels


def product_affinity_groups(pairs: DataFrame) -> DataFrame:
    """Products grouped into the connected components of the frequent-pair graph."""
    labels = connected_components(pairs, "prod_a", "prod_b")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("v").alias("prod_key"), F.col("label").alias("group_id"), "group_size"
    )
