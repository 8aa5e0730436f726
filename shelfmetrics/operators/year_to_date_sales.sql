-- Cumulative revenue per store through each week of its business year.
WITH rev AS (
  SELECT f.store_key, f.yr_wk_num, CAST(f.yr_wk_num // 100 AS INTEGER) AS business_year,
         CAST(SUM(f.total_sales_amt) AS DECIMAL(38,2)) AS revenue
  FROM @weekly_inventory_fact@ AS f GROUP BY 1, 2, 3
)
SELECT store_key, yr_wk_num, business_year, revenue,
       CAST(SUM(revenue) OVER (PARTITION BY store_key, business_year ORDER BY yr_wk_num ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS ytd_revenue
FROM rev
