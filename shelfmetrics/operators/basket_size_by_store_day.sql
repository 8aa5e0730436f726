-- Transactions, lines, units and value per basket for each store and day.
WITH a AS (
  SELECT store_key, trans_dt, CAST(COUNT(DISTINCT trans_id) AS BIGINT) AS transactions, CAST(COUNT(*) AS BIGINT) AS lines,
         CAST(SUM(sales_qty) AS DECIMAL(38,2)) AS units, CAST(SUM(sales_amt) AS DECIMAL(38,2)) AS revenue
  FROM sales_txn WHERE store_key IS NOT NULL AND trans_dt IS NOT NULL GROUP BY 1, 2
)
SELECT *, CAST(lines AS DOUBLE) / NULLIF(CAST(transactions AS DOUBLE), 0) AS avg_lines_per_basket,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(transactions AS DOUBLE), 0) AS avg_basket_value
FROM a
