-- Final running totals per store and day: lines, units and revenue over the whole stream.
SELECT store_key, trans_dt, CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(sales_qty) AS DECIMAL(38,2)) AS units,
       CAST(SUM(sales_amt) AS DECIMAL(38,2)) AS revenue
FROM sales_txn WHERE store_key IS NOT NULL AND trans_dt IS NOT NULL GROUP BY 1, 2
