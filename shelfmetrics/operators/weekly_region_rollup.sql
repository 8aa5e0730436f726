-- Weekly revenue, units and out-of-stock revenue per store, region and country, with subtotals per week.
WITH st AS (SELECT store_key, region, cntry_cd FROM (SELECT DISTINCT * FROM stores)),
j AS (SELECT f.*, st.region, st.cntry_cd FROM @weekly_inventory_fact@ AS f LEFT JOIN st ON f.store_key = st.store_key)
SELECT CASE GROUPING(yr_wk_num, cntry_cd, region, j.store_key) WHEN 0 THEN 'store' WHEN 1 THEN 'region' WHEN 3 THEN 'country' ELSE 'week' END AS level,
       yr_wk_num, region, cntry_cd, j.store_key,
       CAST(SUM(total_sales_amt) AS DECIMAL(38,2)) AS total_sales_amt,
       CAST(SUM(total_sales_qty) AS DECIMAL(38,2)) AS total_sales_qty,
       CAST(SUM(no_stock_impact) AS DECIMAL(38,2)) AS no_stock_impact
FROM j
GROUP BY GROUPING SETS ((yr_wk_num, cntry_cd, region, j.store_key), (yr_wk_num, cntry_cd, region), (yr_wk_num, cntry_cd), (yr_wk_num))
