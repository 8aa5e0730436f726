-- Each store's weekly revenue against the preceding calendar week.
WITH idx AS (SELECT yr_wk_num, ROW_NUMBER() OVER (ORDER BY yr_wk_num) AS i FROM (SELECT DISTINCT yr_wk_num FROM calendar_days WHERE yr_wk_num IS NOT NULL)),
rev AS (
  SELECT f.yr_wk_num, f.store_key, CAST(SUM(f.total_sales_amt) AS DECIMAL(38,2)) AS revenue
  FROM @weekly_inventory_fact@ AS f GROUP BY 1, 2
), r AS (SELECT rev.*, idx.i FROM rev LEFT JOIN idx USING (yr_wk_num))
SELECT a.yr_wk_num, a.store_key, a.revenue, b.revenue AS prev_revenue,
       CAST(a.revenue AS DOUBLE) / NULLIF(CAST(b.revenue AS DOUBLE), 0) - 1 AS growth
FROM r a LEFT JOIN r b ON a.store_key = b.store_key AND b.i = a.i - 1
