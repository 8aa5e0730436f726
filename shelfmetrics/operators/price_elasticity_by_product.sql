-- Least-squares slope of log units on log weighted price over store-day observations per product.
WITH o AS (
  SELECT prod_key, CAST(SUM(sales_qty) AS DOUBLE) AS units,
         CAST(SUM(sales_qty * sales_price) AS DOUBLE) / CAST(SUM(sales_qty) AS DOUBLE) AS price
  FROM sales_txn
  WHERE store_key IS NOT NULL AND prod_key IS NOT NULL AND trans_dt IS NOT NULL AND sales_qty > 0 AND sales_price > 0
  GROUP BY prod_key, store_key, trans_dt
)
SELECT prod_key, CAST(COUNT(*) AS BIGINT) AS observations, CAST(COUNT(DISTINCT round(price, 9)) AS BIGINT) AS distinct_prices,
       regr_slope(ln(units), ln(price)) AS elasticity
FROM o GROUP BY prod_key
HAVING COUNT(*) >= 30 AND COUNT(DISTINCT round(price, 9)) >= 2
