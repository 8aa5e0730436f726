-- Out-of-stock rates on promotion days and other days per product category and calendar month.
WITH s AS (
  SELECT DISTINCT * FROM inventory_snap WHERE cal_dt IS NOT NULL AND store_key IS NOT NULL AND prod_key IS NOT NULL
), d AS (
  SELECT s.*, c.yr_mnth_num, p.category_key
  FROM s
  JOIN (SELECT DISTINCT cal_dt, yr_mnth_num FROM calendar_days WHERE cal_dt IS NOT NULL) c ON s.cal_dt = c.cal_dt
  LEFT JOIN (SELECT prod_key, category_key FROM (SELECT DISTINCT * FROM products)) p ON s.prod_key = p.prod_key
  WHERE s.promotion_flg IS NOT NULL AND s.out_of_stock_flg IS NOT NULL
), a AS (
  SELECT yr_mnth_num, category_key,
         CAST(COUNT(*) FILTER (WHERE promotion_flg) AS BIGINT) AS promo_days,
         CAST(COUNT(*) FILTER (WHERE promotion_flg AND out_of_stock_flg <> 0) AS BIGINT) AS promo_out_days,
         CAST(COUNT(*) FILTER (WHERE NOT promotion_flg) AS BIGINT) AS base_days,
         CAST(COUNT(*) FILTER (WHERE NOT promotion_flg AND out_of_stock_flg <> 0) AS BIGINT) AS base_out_days
  FROM d GROUP BY 1, 2
)
SELECT yr_mnth_num, category_key, promo_days, promo_out_days,
       CAST(promo_out_days AS DOUBLE) / NULLIF(promo_days, 0) AS promo_out_rate,
       base_days, base_out_days,
       CAST(base_out_days AS DOUBLE) / NULLIF(base_days, 0) AS base_out_rate
FROM a
