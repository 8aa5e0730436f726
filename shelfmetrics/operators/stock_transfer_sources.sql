-- Each out-of-stock day of an item with the nearest other store holding it within 500 km, from all pairs of stores.
WITH groups AS (
  SELECT DISTINCT * FROM inventory_snap WHERE cal_dt IS NOT NULL AND store_key IS NOT NULL AND prod_key IS NOT NULL
), snaps AS (
  SELECT cal_dt, store_key, prod_key, ANY_VALUE(inventory_on_hand_qty) AS qty, ANY_VALUE(out_of_stock_flg) AS flg
  FROM groups GROUP BY ALL HAVING COUNT(*) = 1
), places AS (
  SELECT store_key, RADIANS(MIN(latitude)::DOUBLE) AS lat, RADIANS(MIN(longitude)::DOUBLE) AS lon
  FROM stores WHERE store_key IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY store_key HAVING COUNT(DISTINCT (latitude, longitude)) = 1
), apart AS (
  SELECT a.store_key, b.store_key AS from_store_key,
         2 * 6371.0 * ASIN(SQRT(LEAST(1.0, POW(SIN((b.lat - a.lat) / 2), 2) + COS(a.lat) * COS(b.lat) * POW(SIN((b.lon - a.lon) / 2), 2)))) AS km
  FROM places a JOIN places b ON a.store_key <> b.store_key
), ranked AS (
  SELECT m.cal_dt, m.store_key, m.prod_key, p.from_store_key, h.qty, p.km,
         ROW_NUMBER() OVER (PARTITION BY m.cal_dt, m.store_key, m.prod_key ORDER BY p.km, p.from_store_key) AS place
  FROM snaps m JOIN apart p ON p.store_key = m.store_key AND p.km <= 500
  JOIN snaps h ON h.cal_dt = m.cal_dt AND h.prod_key = m.prod_key AND h.store_key = p.from_store_key AND h.flg = 0 AND h.qty > 0
  WHERE m.flg <> 0
)
SELECT m.cal_dt, m.store_key, m.prod_key, r.from_store_key, r.qty AS from_stock_qty, r.km AS distance_km
FROM snaps m LEFT JOIN ranked r ON r.cal_dt = m.cal_dt AND r.store_key = m.store_key AND r.prod_key = m.prod_key AND r.place = 1
WHERE m.flg <> 0
