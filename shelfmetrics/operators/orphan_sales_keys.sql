-- Store and product keys of sales lines missing from the store and product tables.
SELECT 'store' AS key_type, store_key AS key_value, CAST(COUNT(*) AS BIGINT) AS line_count,
       CAST(SUM(sales_amt) AS DECIMAL(38,2)) AS sales_amt
FROM sales_txn
WHERE store_key IS NOT NULL AND store_key NOT IN (SELECT store_key FROM stores WHERE store_key IS NOT NULL)
GROUP BY store_key
UNION ALL
SELECT 'product', prod_key, COUNT(*), CAST(SUM(sales_amt) AS DECIMAL(38,2))
FROM sales_txn
WHERE prod_key IS NOT NULL AND prod_key NOT IN (SELECT prod_key FROM products WHERE prod_key IS NOT NULL)
GROUP BY prod_key
