"""Transfers between stores: for an item that a store lacks, the nearest other store that has it.

Stores are put into cells of a cube-shaped grid around the globe, so two stores within
reach of each other lie in the same cell or in neighbouring ones, also across the date
line and at the poles. The search widens step by step: an item found within the first
reach is settled, and only the others look further. Snapshots thus meet by day, product
and cell, and a store is compared with a few others however many there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmetrics.functions.columns import all_not_null
from shelfmetrics.operators.daily import agreeing_snapshots, dealt
from shelfmetrics.schemas import KEY
from shelfmetrics.session import materialize

EARTH_KM = 6371.0
REACH_KM = (25.0, 110.0, 500.0)


def store_positions(stores: DataFrame) -> DataFrame:
    """Latitude and longitude in degrees of each store whose rows that state both agree."""
    known = stores.where(all_not_null("store_key", "latitude", "longitude")).groupBy("store_key")
    ends = known.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in ("latitude", "longitude") for f in (F.min, F.max)])
    agree = ends.where("min_latitude = max_latitude AND min_longitude = max_longitude")
    return agree.select("store_key", F.col("min_latitude").cast("double").alias("latitude"), F.col("min_longitude").cast("double").alias("longitude"))


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    lat, lon = F.sin(F.radians(lat2 - lat1) / 2), F.sin(F.radians(lon2 - lon1) / 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), lat * lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon * lon)))


def grid_cell(latitude: Column, longitude: Column, reach_km: float, shift: tuple[int, int, int] | None = None) -> Column:
    """The cell of a point; points at most ``reach_km`` apart differ by one at most in each direction."""
    side = 2 * F.sin(F.lit(reach_km / EARTH_KM / 2)) * 1.000001
    lat, lon = F.radians(latitude), F.radians(longitude)
    axes = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return F.struct(*[(F.floor(a / side) + s).cast("int").alias(n) for a, s, n in zip(axes, shift or (0, 0, 0), "xyz")])


def _nearest_within(missing: DataFrame, held: DataFrame, positions: DataFrame, reach_km: float) -> DataFrame:
    """For each missing item the nearest store that has it, if one is within reach.

    The more items are missing or held, the more tasks share the sorting that brings them together.
    """
    own = grid_cell(F.col("latitude"), F.col("longitude"), reach_km)
    steps = (-1, 0, 1)
    around = F.array(*[grid_cell(F.col("latitude"), F.col("longitude"), reach_km, (x, y, z)) for x in steps for y in steps for z in steps])
    taken = positions.select(own.alias("cell")).distinct()
    looking = positions.select("*", F.explode(around).alias("cell")).join(taken, "cell", "left_semi")
    there = positions.select(F.col("store_key").alias("from_store_key"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), own.alias("cell"))
    wanted, offered, meeting = missing.join(looking, "store_key"), held.join(there, "from_store_key"), ["cal_dt", "prod_key", "cell"]
    pairs = dealt(wanted, wanted.count() + offered.count(), meeting).join(offered, meeting)
    far = distance_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    found = pairs.select(*KEY, F.struct(far.alias("distance_km"), "from_store_key", "from_stock_qty").alias("best")).where((F.col("best.distance_km") <= reach_km) & (F.col("from_store_key") != F.col("store_key")))
    return found.groupBy(*KEY).agg(F.min("best").alias("best"))


def transfer_sources(inventory: DataFrame, stores: DataFrame, reach_km: tuple[float, ...] = REACH_KM) -> DataFrame:
    """One row per day, store and product out of stock, with the nearest other store that holds it that day.

    ``reach_km`` lists the distances searched, rising; the last is the limit. Of equally
    near stores the one with the least key counts. The store, its stock and the distance
    are NULL where no store qualifies or the position of the store in need is not known.
    Conflicting snapshots of a day, store and product take no part.
    """
    snapshots = materialize(agreeing_snapshots(inventory.where(all_not_null(*KEY))).select(*KEY, "inventory_on_hand_qty", "out_of_stock_flg"), "stock_by_day")
    positions = materialize(store_positions(stores), "store_positions")
    missing = snapshots.where("out_of_stock_flg != 0").select(*KEY)
    held = snapshots.where("out_of_stock_flg = 0 AND inventory_on_hand_qty > 0").select(
        "cal_dt", "prod_key", F.col("store_key").alias("from_store_key"), F.col("inventory_on_hand_qty").alias("from_stock_qty")
    )
    settled, open_items = [], missing.join(positions.select("store_key"), "store_key", "left_semi").select(*KEY)
    for reach in reach_km:
        settled.append(materialize(_nearest_within(open_items, held, positions, reach), "transfers"))
        open_items = materialize(open_items.join(settled[-1], KEY, "left_anti").select(*KEY), "open_items")
        if open_items.isEmpty():
            break
    found = reduce(DataFrame.unionByName, settled)
    return missing.join(found, KEY, "left").select(*KEY, "best.from_store_key", "best.from_stock_qty", "best.distance_km")
