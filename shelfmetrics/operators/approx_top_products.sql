-- Products holding at least one percent of all sales lines with a product key, with their line counts.
WITH c AS (SELECT prod_key, COUNT(*) AS n FROM sales_txn WHERE prod_key IS NOT NULL GROUP BY prod_key)
SELECT prod_key, CAST(n AS BIGINT) AS est_lines FROM c
WHERE n >= 0.01 * (SELECT COUNT(*) FROM sales_txn WHERE prod_key IS NOT NULL)
