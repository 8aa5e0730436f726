-- Per item: sales days with no same-day snapshot, their units and revenue, and whether any snapshot exists.
WITH s AS (SELECT * FROM @daily_sales_stage@ AS a), i AS (SELECT * FROM @daily_inventory_stage@ AS b),
blind AS (
  SELECT s.* FROM s WHERE NOT EXISTS (
    SELECT 1 FROM i WHERE i.cal_dt = s.cal_dt AND i.store_key = s.store_key AND i.prod_key = s.prod_key)
)
SELECT store_key, prod_key, CAST(COUNT(*) AS BIGINT) AS days,
       CAST(SUM(sales_qty) AS DECIMAL(38,2)) AS sales_qty, CAST(SUM(sales_amt) AS DECIMAL(38,2)) AS sales_amt,
       EXISTS (SELECT 1 FROM i WHERE i.store_key = blind.store_key AND i.prod_key = blind.prod_key) AS has_any_snapshot
FROM blind GROUP BY store_key, prod_key
