-- Runs of calendar days without a snapshot between each item's first and last snapshot.
WITH idx AS (
  SELECT cal_dt, ROW_NUMBER() OVER (ORDER BY cal_dt) AS i FROM (SELECT DISTINCT cal_dt FROM calendar_days WHERE cal_dt IS NOT NULL)
), s AS (
  SELECT DISTINCT x.store_key, x.prod_key, idx.i FROM inventory_snap x JOIN idx ON x.cal_dt = idx.cal_dt
  WHERE x.store_key IS NOT NULL AND x.prod_key IS NOT NULL
), n AS (
  SELECT store_key, prod_key, i, LEAD(i) OVER (PARTITION BY store_key, prod_key ORDER BY i) AS j FROM s
)
SELECT n.store_key, n.prod_key, a.cal_dt AS gap_start, b.cal_dt AS gap_end, CAST(n.j - n.i - 1 AS INTEGER) AS gap_days
FROM n JOIN idx a ON a.i = n.i + 1 JOIN idx b ON b.i = n.j - 1
WHERE n.j - n.i > 1
