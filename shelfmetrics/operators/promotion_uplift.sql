-- Mean daily units on promotion and other snapshot days per product, and the uplift.
WITH f AS (SELECT DISTINCT cal_dt, store_key, prod_key, promotion_flg FROM inventory_snap
           WHERE cal_dt IS NOT NULL AND store_key IS NOT NULL AND prod_key IS NOT NULL),
d AS (
  SELECT x.prod_key, f.promotion_flg, CAST(x.sales_qty AS DOUBLE) AS units
  FROM @daily_fact_stage@ AS x JOIN f ON x.cal_dt = f.cal_dt AND x.store_key = f.store_key AND x.prod_key = f.prod_key
  WHERE x.snapshot_dt IS NOT NULL AND f.promotion_flg IS NOT NULL
), a AS (
  SELECT prod_key, CAST(COUNT(*) FILTER (WHERE promotion_flg) AS BIGINT) AS promo_days,
         CAST(COUNT(*) FILTER (WHERE NOT promotion_flg) AS BIGINT) AS base_days,
         AVG(units) FILTER (WHERE promotion_flg) AS promo_avg_units,
         AVG(units) FILTER (WHERE NOT promotion_flg) AS base_avg_units
  FROM d GROUP BY prod_key
)
SELECT *, promo_avg_units / NULLIF(base_avg_units, 0) - 1 AS uplift FROM a
