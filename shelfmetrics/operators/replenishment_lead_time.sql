-- Days from the start of each stock-out streak to the next snapshot that holds stock.
WITH d AS (SELECT * FROM @daily_inventory_stage@ AS x),
s AS (SELECT * FROM @stockout_streaks@ AS y),
n AS (
  SELECT store_key, prod_key, cal_dt AS streak_end,
         MIN(CASE WHEN out_of_stock_flg = 0 AND stock_on_hand_qty > 0 THEN cal_dt END) OVER (
           PARTITION BY store_key, prod_key ORDER BY cal_dt ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS restocked_dt
  FROM d
)
SELECT s.store_key, s.prod_key, s.streak_start, s.streak_end, n.restocked_dt,
       CAST(date_diff('day', s.streak_start, n.restocked_dt) AS INTEGER) AS lead_days
FROM s LEFT JOIN n ON s.store_key = n.store_key AND s.prod_key = n.prod_key AND s.streak_end = n.streak_end
