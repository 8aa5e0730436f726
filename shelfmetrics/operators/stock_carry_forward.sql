-- Each daily sales row with the latest snapshot of its item on or before the day.
WITH s AS (SELECT * FROM @daily_sales_stage@ AS a), i AS (SELECT * FROM @daily_inventory_stage@ AS b)
SELECT s.cal_dt, s.store_key, s.prod_key, s.sales_qty, i.cal_dt AS known_snapshot_dt,
       i.stock_on_hand_qty AS known_stock_qty, CAST(date_diff('day', i.cal_dt, s.cal_dt) AS INTEGER) AS days_stale
FROM s ASOF LEFT JOIN i ON s.store_key = i.store_key AND s.prod_key = i.prod_key AND s.cal_dt >= i.cal_dt
