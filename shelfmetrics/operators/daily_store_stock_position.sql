-- Items tracked, units on hand and on order, and out-of-stock share per store and day.
SELECT store_key, cal_dt, CAST(COUNT(*) AS BIGINT) AS items,
       CAST(SUM(stock_on_hand_qty) AS DECIMAL(38,2)) AS on_hand_qty, CAST(SUM(ordered_stock_qty) AS DECIMAL(38,2)) AS on_order_qty,
       CAST(COUNT(*) FILTER (WHERE out_of_stock_flg = 1) AS BIGINT) AS out_items,
       CAST(COUNT(*) FILTER (WHERE out_of_stock_flg = 1) AS DOUBLE) / COUNT(*) AS out_share
FROM @daily_inventory_stage@ AS d
GROUP BY store_key, cal_dt
