WITH days AS (SELECT cal_dt, count(*) AS listed, count(yr_wk_num) AS weeks FROM calendar_days GROUP BY cal_dt),
kinds AS (
  SELECT cal_dt, store_key, prod_key, count(*) AS kinds
  FROM (SELECT DISTINCT * FROM inventory_snap) GROUP BY cal_dt, store_key, prod_key),
copies AS (
  SELECT cal_dt, store_key, prod_key,
         row_number() OVER (PARTITION BY cal_dt, store_key, prod_key) AS copy
  FROM inventory_snap),
rows AS (
  SELECT 'sales_txn' AS source_table,
         CASE WHEN trans_dt IS NULL OR store_key IS NULL OR prod_key IS NULL THEN 'null_key'
              WHEN coalesce(weeks, 0) = 0 THEN 'off_calendar'
              WHEN listed > 1 THEN 'repeated_date' ELSE 'published' END AS outcome,
         sales_qty, sales_amt
  FROM sales_txn LEFT JOIN days ON cal_dt = trans_dt
  UNION ALL
  SELECT 'inventory_snap',
         CASE WHEN c.cal_dt IS NULL OR c.store_key IS NULL OR c.prod_key IS NULL THEN 'null_key'
              WHEN coalesce(weeks, 0) = 0 THEN 'off_calendar'
              WHEN listed > 1 THEN 'repeated_date'
              WHEN kinds > 1 THEN 'conflict'
              WHEN copy > 1 THEN 'repeat' ELSE 'published' END,
         NULL, NULL
  FROM copies c LEFT JOIN days d ON d.cal_dt = c.cal_dt
  LEFT JOIN kinds k ON k.cal_dt = c.cal_dt AND k.store_key = c.store_key AND k.prod_key = c.prod_key)
SELECT source_table, outcome, count(*) AS row_count,
       sum(sales_qty)::DECIMAL(38,2) AS sales_qty, sum(sales_amt)::DECIMAL(38,2) AS sales_amt
FROM rows GROUP BY source_table, outcome
