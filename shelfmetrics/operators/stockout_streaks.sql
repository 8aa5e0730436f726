-- Maximal runs of consecutive dates on which an item was flagged out of stock.
WITH o AS (
  SELECT DISTINCT store_key, prod_key, cal_dt FROM @daily_inventory_stage@ AS d WHERE out_of_stock_flg = 1
), g AS (
  SELECT *, cal_dt - CAST(ROW_NUMBER() OVER (PARTITION BY store_key, prod_key ORDER BY cal_dt) AS INTEGER) AS island FROM o
)
SELECT store_key, prod_key, MIN(cal_dt) AS streak_start, MAX(cal_dt) AS streak_end, CAST(COUNT(*) AS INTEGER) AS streak_days
FROM g GROUP BY store_key, prod_key, island
