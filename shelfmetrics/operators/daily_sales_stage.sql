-- Daily sales staging: one row per day, store and product with summed units, revenue and cost.
SELECT trans_dt AS cal_dt, store_key, prod_key,
       CAST(SUM(sales_qty) AS DECIMAL(38,2)) AS sales_qty,
       CAST(SUM(sales_amt) AS DECIMAL(38,2)) AS sales_amt,
       CAST(SUM(sales_cost) AS DECIMAL(38,2)) AS cost_amt
FROM sales_txn
WHERE trans_dt IS NOT NULL AND store_key IS NOT NULL AND prod_key IS NOT NULL
GROUP BY trans_dt, store_key, prod_key
