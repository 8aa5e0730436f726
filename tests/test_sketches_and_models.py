"""Sketch error bounds, exact sampling, pair graphs, running totals and model quality bars."""

import math

import pandas as pd
from pyspark.sql import functions as F

from shelfmetrics import queries as Q
from shelfmetrics.operators import approx, baskets, daily
from shelfmetrics.operators.ordered import dense_rank_within, running_totals
from shelfmetrics.sources import tables as T


def test_running_totals_match_a_sorted_cumulative_sum(spark):
    # Made-up groups, one of them holding most rows, and a NULL group.
    rows = [(g, i, float(i % 7)) for g, n in (("hot", 500), ("cold", 7), (None, 9)) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, i int, v double").repartition(5)
    out = running_totals(df, ["g"], [F.col("v").desc(), F.col("i").asc()], {"cum": F.col("v")}).toPandas()
    ref = pd.DataFrame(rows, columns=["g", "i", "v"]).fillna({"g": "<null>"})
    ref = ref.sort_values(["g", "v", "i"], ascending=[True, False, True])
    ref["pos"] = ref.groupby("g").cumcount() + 1
    ref["cum"] = ref.groupby("g")["v"].cumsum()
    out = out.fillna({"g": "<null>"}).merge(ref, on=["g", "i"], suffixes=("", "_ref"))
    assert len(out) == len(rows)
    assert (out["_pos"] == out["pos"]).all() and (out["cum"] - out["cum_ref"]).abs().max() < 1e-9
    assert (out.groupby("g")["_group_rows"].first() == ref.groupby("g").size()).all()


def test_dense_rank_within_matches_pandas_with_ties(spark):
    # Made-up values: a hot group with many ties and a NULL group.
    rows = [(g, i, float(i % 13)) for g, n in (("hot", 400), ("cold", 5), (None, 6)) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, i int, v double").repartition(4)
    out = dense_rank_within(df, ["g"], "v").toPandas().fillna({"g": "<null>"})
    ref = pd.DataFrame(rows, columns=["g", "i", "v"]).fillna({"g": "<null>"})
    ref["r"] = ref.groupby("g")["v"].rank(method="dense", ascending=False).astype(int)
    m = out.merge(ref, on=["g", "i"])
    assert len(m) == len(rows) and (m["dense_rank"] == m["r"]).all()


def test_stratified_sample_takes_exactly_the_ceiling_per_store(spark, sf):
    sales = T.sales(spark, sf)
    sample = approx.stratified_sales_sample(sales, 0.01, seed=11)
    sizes = {r["store_key"]: r["count"] for r in sales.groupBy("store_key").count().collect()}
    got = {r["store_key"]: r["count"] for r in sample.groupBy("store_key").count().collect()}
    assert got == {k: math.ceil(0.01 * n) for k, n in sizes.items()}
    again = approx.stratified_sales_sample(sales, 0.01, seed=11)
    assert sorted(map(str, sample.collect())) == sorted(map(str, again.collect()))
    assert sample.subtract(sales).count() == 0


def test_distinct_products_within_five_percent(spark, sf):
    est = Q.approx_distinct_products_per_store(spark, sf).toPandas()
    sales = T.sales(spark, sf).where(F.col("store_key").isNotNull() & F.col("prod_key").isNotNull())
    cal = T.calendar(spark, sf).select(F.col("cal_dt").alias("trans_dt"), "yr_wk_num").distinct()
    exact = (
        sales.join(cal, "trans_dt")
        .groupBy("store_key", F.floor(F.col("yr_wk_num") / 100).cast("int").alias("business_year"))
        .agg(F.count_distinct("prod_key").alias("exact"))
        .toPandas()
    )
    m = est.merge(exact, on=["store_key", "business_year"], how="outer")
    assert len(m) == len(est) == len(exact)
    assert ((m["distinct_products"] - m["exact"]).abs() <= 0.05 * m["exact"]).all()


def test_basket_quantiles_within_one_percent_of_rank(spark, sf):
    q = Q.approx_basket_value_quantiles(spark, sf).toPandas()
    values = approx.basket_values(T.sales(spark, sf)).toPandas()
    for _, row in q.iterrows():
        v = values[values.store_key == row.store_key]["value"].astype(float)
        assert len(v) == row.baskets
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert (v < row[col]).mean() <= p + 0.01
            assert (v <= row[col]).mean() >= p - 0.01


def test_affinity_groups_are_connected_components(spark, sf):
    pairs = Q.frequent_product_pairs(spark, sf).toPandas()
    groups = baskets.product_affinity_groups(spark.createDataFrame(pairs)).toPandas()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in zip(pairs.prod_a, pairs.prod_b):
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    expected = {p: find(p) for p in parent}
    assert dict(zip(groups.prod_key, groups.group_id)) == expected
    sizes = pd.Series(expected).value_counts()
    assert all(groups.group_size == groups.group_id.map(sizes))


def _auc(y, s):
    r = pd.Series(s).rank(method="average").values
    pos = y == 1
    npos, nneg = pos.sum(), len(y) - pos.sum()
    return (r[pos].sum() - npos * (npos + 1) / 2) / (npos * nneg)


def test_stockout_risk_ranks_next_day_stockouts(spark, sf):
    risk = Q.stockout_risk_model(spark, sf).toPandas()
    labels = (
        daily.daily_inventory(T.inventory(spark, sf))
        .where(F.col("out_of_stock_flg").isNotNull())
        .select(F.date_sub("cal_dt", 1).alias("cal_dt"), "store_key", "prod_key", F.col("out_of_stock_flg").alias("y"))
        .toPandas()
    )
    m = risk.merge(labels, on=["cal_dt", "store_key", "prod_key"])
    assert len(m) == len(risk) and risk.risk.between(0, 1).all()
    assert _auc(m["y"].values, m["risk"].values) >= 0.75


def test_forecast_beats_the_naive_last_week(spark, sf):
    fc = Q.demand_forecast_next_weeks(spark, sf).toPandas()
    wf = Q.weekly_fact_computed(spark, sf).select("yr_wk_num", "store_key", "prod_key", F.col("total_sales_qty").cast("double").alias("a")).toPandas()
    weeks = sorted(T.calendar(spark, sf).select("yr_wk_num").distinct().toPandas().yr_wk_num)
    assert sorted(fc.yr_wk_num.unique()) == weeks[-8:]
    m = fc.merge(wf, on=["yr_wk_num", "store_key", "prod_key"], how="left").fillna({"a": 0.0})
    naive = wf[wf.yr_wk_num == weeks[-9]][["store_key", "prod_key", "a"]].rename(columns={"a": "n"})
    m = m.merge(naive, on=["store_key", "prod_key"], how="left").fillna({"n": 0.0})
    assert (m.forecast_units - m.a).abs().sum() <= (m.n - m.a).abs().sum()


def test_sales_profile_clusters_cover_every_selling_product(spark, sf):
    out = Q.product_clusters_by_sales_profile(spark, sf).toPandas()
    assert out.prod_key.is_unique and out.cluster.between(0, 3).all()
    assert (out.peak_share > 0).all() and (out.peak_share <= 1).all()


def test_frequent_pairs_stay_exact_with_huge_baskets(spark):
    import itertools
    import random
    from collections import Counter
    from decimal import Decimal

    from shelfmetrics.schemas import SALES

    # Made-up baskets: six huge ones, many small ones, and lines without a transaction.
    rng = random.Random(5)
    carts = {t: set(range(1, 150 + 10 * t)) for t in range(1, 7)}
    for t in range(100, 400):
        carts[t] = set(rng.sample(range(1, 40), rng.randint(2, 5)))
    rows = []
    for t, prods in carts.items():
        for p in sorted(prods):
            rows.append((t, p, 1, None, 1200, Decimal("1.00"), None, Decimal("1.00"), None, None, None, None))
    rows.append((999, 7, 1, None, 1200, Decimal("-1.00"), None, None, None, None, None, None))
    rows += [(None, p, 1, None, 1200, Decimal("1.00"), None, None, None, None, None, None) for p in range(1, 300)]
    df = spark.createDataFrame(rows, SALES)
    got = {(r["prod_a"], r["prod_b"]): r["pair_count"] for r in baskets.frequent_product_pairs(df, min_count=5).collect()}
    counts = Counter(pair for prods in carts.values() for pair in itertools.combinations(sorted(prods), 2))
    assert got == {pair: n for pair, n in counts.items() if n >= 5}


def test_connected_components_on_a_long_chain_and_a_star(spark):
    # Made-up graph: a 60-vertex chain numbered backwards, a star, and an isolated edge.
    edges = [(i + 1, i) for i in range(100, 160)] + [(500, j) for j in range(501, 520)] + [(900, 901)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["v"]: r["label"] for r in baskets.connected_components(df).collect()}
    assert all(got[v] == 100 for v in range(100, 161))
    assert all(got[v] == 500 for v in range(500, 520))
    assert got[900] == got[901] == 900
