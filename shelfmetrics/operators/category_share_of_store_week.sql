-- Each product category's share of a store's weekly revenue.
WITH p AS (SELECT prod_key, category_key, category_name FROM (SELECT DISTINCT * FROM products)),
c AS (
  SELECT f.yr_wk_num, f.store_key, p.category_key, p.category_name, CAST(SUM(f.total_sales_amt) AS DECIMAL(38,2)) AS revenue
  FROM @weekly_inventory_fact@ AS f LEFT JOIN p ON f.prod_key = p.prod_key
  GROUP BY 1, 2, 3, 4
)
SELECT *, CAST(revenue AS DOUBLE) / NULLIF(CAST(SUM(revenue) OVER (PARTITION BY yr_wk_num, store_key) AS DOUBLE), 0) AS revenue_share
FROM c
