-- Day, store and product keys with several snapshot rows, and whether those rows differ.
SELECT cal_dt, store_key, prod_key, CAST(SUM(n) AS BIGINT) AS total_rows, CAST(COUNT(*) AS BIGINT) AS distinct_rows,
       COUNT(*) > 1 AS conflicting
FROM (SELECT cal_dt, store_key, prod_key, inventory_on_hand_qty, inventory_on_order_qty, out_of_stock_flg,
             waste_qty, promotion_flg, next_delivery_dt, COUNT(*) AS n
      FROM inventory_snap
      WHERE cal_dt IS NOT NULL AND store_key IS NOT NULL AND prod_key IS NOT NULL
      GROUP BY ALL) x
GROUP BY cal_dt, store_key, prod_key
HAVING SUM(n) >= 2
