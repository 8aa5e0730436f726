-- Days of stock cover on each snapshot day: stock over the trailing mean of daily units over 28 days, or since the first row.
WITH d AS (SELECT * FROM @daily_fact_stage@ AS x),
t AS (
  SELECT cal_dt, store_key, prod_key, snapshot_dt, stock_on_hand_qty,
         SUM(CAST(COALESCE(sales_qty, 0) AS DOUBLE)) OVER (
           PARTITION BY store_key, prod_key ORDER BY cal_dt RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW)
         / least(28, cal_dt - MIN(cal_dt) OVER (PARTITION BY store_key, prod_key) + 1) AS avg_daily_units
  FROM d
)
SELECT cal_dt, store_key, prod_key, stock_on_hand_qty, avg_daily_units,
       CASE WHEN avg_daily_units > 0 THEN CAST(stock_on_hand_qty AS DOUBLE) / avg_daily_units END AS cover_days
FROM t WHERE snapshot_dt IS NOT NULL
