-- Weekly fact: daily fact rows on calendar dates aggregated per business week, store and product.
WITH d AS (SELECT * FROM @daily_fact_stage@ AS x),
cal AS (
  SELECT DISTINCT cal_dt, yr_wk_num FROM calendar_days
  WHERE cal_dt IS NOT NULL AND yr_wk_num IS NOT NULL
),
wk AS (
  SELECT yr_wk_num, MAX(cal_dt) AS week_end_dt FROM calendar_days
  WHERE yr_wk_num IS NOT NULL GROUP BY yr_wk_num
),
a AS (
  SELECT c.yr_wk_num, w.week_end_dt AS cal_dt, d.store_key, d.prod_key,
         CAST(COALESCE(SUM(d.sales_qty), 0) AS DECIMAL(38,2)) AS total_sales_qty,
         CAST(COALESCE(SUM(d.sales_amt), 0) AS DECIMAL(38,2)) AS total_sales_amt,
         CAST(arg_max_null(d.stock_on_hand_qty, d.snapshot_dt) AS DECIMAL(38,2)) AS eow_stock_on_hand_qty,
         CAST(arg_max_null(d.ordered_stock_qty, d.snapshot_dt) AS DECIMAL(38,2)) AS eow_ordered_stock_qty,
         CAST(COALESCE(SUM(d.cost_amt), 0) AS DECIMAL(38,2)) AS total_cost_amt,
         CAST(COALESCE(SUM(CASE WHEN d.low_stock_flg = 1
                                THEN d.sales_amt - d.stock_on_hand_amt ELSE 0 END), 0)
              AS DECIMAL(38,6)) AS potential_low_stock_impact,
         CAST(COALESCE(SUM(CASE WHEN d.out_of_stock_flg = 1 THEN COALESCE(d.sales_amt, 0) ELSE 0 END), 0)
              AS DECIMAL(38,2)) AS no_stock_impact,
         CAST(SUM(CASE WHEN d.low_stock_flg = 1 THEN 1 ELSE 0 END) AS BIGINT) AS low_stock_instances,
         CAST(SUM(CASE WHEN d.out_of_stock_flg = 1 THEN 1 ELSE 0 END) AS BIGINT) AS no_stock_instances
  FROM d JOIN cal c ON d.cal_dt = c.cal_dt JOIN wk w ON c.yr_wk_num = w.yr_wk_num
  GROUP BY c.yr_wk_num, w.week_end_dt, d.store_key, d.prod_key
)
SELECT yr_wk_num, cal_dt, store_key, prod_key, total_sales_qty, total_sales_amt,
       CAST(total_sales_amt AS DOUBLE) / NULLIF(CAST(total_sales_qty AS DOUBLE), 0) AS avg_sales_price,
       eow_stock_on_hand_qty, eow_ordered_stock_qty, total_cost_amt,
       CAST(no_stock_instances AS DOUBLE) / 7 AS out_of_stock_pct,
       1.0 - CAST(no_stock_instances AS DOUBLE) / 7 AS in_stock_pct,
       CAST(no_stock_instances + low_stock_instances AS BIGINT) AS total_low_stock_impact,
       potential_low_stock_impact, no_stock_impact, low_stock_instances, no_stock_instances,
       CAST(eow_stock_on_hand_qty AS DOUBLE) / NULLIF(CAST(total_sales_qty AS DOUBLE), 0) AS weeks_of_supply
FROM a
