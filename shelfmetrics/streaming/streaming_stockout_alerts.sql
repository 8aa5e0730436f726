-- Alerts: an item flagged out of stock whose previous snapshot was not (or that has none).
WITH s AS (
  SELECT store_key, prod_key, cal_dt,
         MAX(CASE WHEN out_of_stock_flg IS NULL THEN -1 WHEN out_of_stock_flg <> 0 THEN 1 ELSE 0 END) AS f
  FROM inventory_snap WHERE store_key IS NOT NULL AND prod_key IS NOT NULL AND cal_dt IS NOT NULL
  GROUP BY 1, 2, 3
), l AS (
  SELECT *, LAG(f) OVER w AS prev_f, LAG(cal_dt) OVER w AS prev_dt FROM s
  WINDOW w AS (PARTITION BY store_key, prod_key ORDER BY cal_dt)
)
SELECT store_key, prod_key, cal_dt AS alert_dt, prev_dt AS prev_snapshot_dt FROM l
WHERE f = 1 AND (prev_f IS NULL OR prev_f <> 1)
