-- Lines whose amount or margin does not add up within 0.01, per rule and store.
WITH x AS (
  SELECT store_key, 'amount' AS rule, abs(sales_qty * sales_price - discount - sales_amt) AS diff FROM sales_txn
  UNION ALL
  SELECT store_key, 'margin', abs(sales_amt - sales_cost - sales_mgrn) FROM sales_txn
)
SELECT rule, store_key, CAST(COUNT(*) AS BIGINT) AS line_count, CAST(SUM(diff) AS DECIMAL(38,4)) AS amount_diff
FROM x WHERE diff > 0.01
GROUP BY rule, store_key
