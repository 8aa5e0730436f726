-- Items holding stock at their latest snapshot with no units sold in the calendar's last eight weeks.
WITH weeks AS (SELECT DISTINCT yr_wk_num FROM calendar_days WHERE yr_wk_num IS NOT NULL ORDER BY yr_wk_num DESC LIMIT 8),
recent AS (SELECT DISTINCT cal_dt FROM calendar_days WHERE yr_wk_num IN (SELECT yr_wk_num FROM weeks)),
inv AS (SELECT * FROM @daily_inventory_stage@ AS d),
latest AS (
  SELECT store_key, prod_key, MAX(cal_dt) AS last_snapshot_dt, arg_max_null(stock_on_hand_qty, cal_dt) AS stock_on_hand_qty
  FROM inv GROUP BY store_key, prod_key
), sold AS (
  SELECT store_key, prod_key, MAX(cal_dt) AS last_sale_dt,
         BOOL_OR(cal_dt IN (SELECT cal_dt FROM recent)) AS sold_recently
  FROM @daily_sales_stage@ AS s WHERE sales_qty > 0 GROUP BY store_key, prod_key
)
SELECT l.store_key, l.prod_key, l.last_snapshot_dt, l.stock_on_hand_qty, s.last_sale_dt
FROM latest l LEFT JOIN sold s ON l.store_key = s.store_key AND l.prod_key = s.prod_key
WHERE l.stock_on_hand_qty > 0 AND NOT COALESCE(s.sold_recently, FALSE)
