"""Transfer sources against a comparison of all stores (places and stock invented for the tests)."""

import datetime as dt
import math
import random
from decimal import Decimal

import pytest

from shelfmetrics.operators.transfers import transfer_sources

DAY = dt.date(2023, 5, 1)
STOCK = "cal_dt date, store_key long, prod_key long, inventory_on_hand_qty decimal(38,2), inventory_on_order_qty decimal(38,2), out_of_stock_flg int, waste_qty decimal(38,2), promotion_flg boolean, next_delivery_dt date"
STORES = "store_key long, latitude decimal(19,6), longitude decimal(19,6)"


def km(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(float(x)) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def places():
    rng = random.Random(8)
    near = [(53 + rng.uniform(-4, 4), -113 + rng.uniform(-7, 7)) for _ in range(40)]
    line = [(rng.uniform(-3, 3), rng.choice([179.9, -179.9]) + rng.uniform(-0.1, 0.1)) for _ in range(12)]
    poles = [(rng.choice([-1, 1]) * rng.uniform(88, 90), rng.uniform(-180, 180)) for _ in range(16)]
    twins = [near[0], near[0], near[1], (0, 60), (0, 64.4), (0, 64.6), (-90, 0), (-90, 170)]
    return {i: (Decimal(f"{a:.6f}"), Decimal(f"{b:.6f}")) for i, (a, b) in enumerate(near + line + poles + twins)}


@pytest.mark.parametrize("reach", [(25.0, 110.0, 500.0), (500.0,)])
def test_nearest_store_equals_a_comparison_of_all(spark, reach):
    at, rng = places(), random.Random(1)
    rows = [(DAY + dt.timedelta(days=d), s, p, Decimal(rng.randrange(4)), None, rng.choice([0, 0, 1, None]), None, None, None) for d in range(2) for s in [*at, 900, 901] for p in range(3)]
    rows += rows[:5] + [(*rows[9][:3], Decimal(77), *rows[9][4:])]  # repeats count once, contradictions not at all
    stores = [(s, *p) for s, p in at.items()] + [(900, None, Decimal(1)), (901, Decimal(1), Decimal(1)), (901, Decimal(1), Decimal(2)), (3, None, None), (None, Decimal(0), Decimal(0))]
    kept = {r[:3]: r for r in rows if r[:3] != rows[9][:3]}
    want = {}
    for (day, store, prod), row in kept.items():
        if row[5]:
            others = [(km(at[store], at[o]), o, r[3]) for (d, o, p), r in kept.items() if store in at and o in at and o != store and (d, p) == (day, prod) and r[5] == 0 and r[3] > 0]
            want[day, store, prod] = min((o for o in others if o[0] <= 500), default=(None, None, None))
    got = {tuple(r)[:3]: (r["distance_km"], r["from_store_key"], r["from_stock_qty"]) for r in transfer_sources(spark.createDataFrame(rows, STOCK), spark.createDataFrame(stores, STORES), reach).collect()}
    assert got.keys() == want.keys()
    assert sum(w[1] is not None for w in want.values()) > 60 and {w[1] for k, w in want.items() if k[1] in (900, 901)} == {None}
    for key, (distance, store, qty) in want.items():
        assert got[key][1:] == (store, qty)
        assert got[key][0] == (None if distance is None else pytest.approx(distance, abs=1e-6))


def test_empty_tables(spark):
    assert transfer_sources(spark.createDataFrame([], STOCK), spark.createDataFrame([], STORES)).count() == 0
