-- Analyst query: weekly revenue, units and out-of-stock revenue per country and category, 2022-03-01 to 2022-08-31.
SELECT f.cal_dt, s.cntry_cd, p.category_name,
       CAST(SUM(f.total_sales_amt) AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(f.total_sales_qty) AS DECIMAL(38,2)) AS units,
       CAST(SUM(f.no_stock_impact) AS DECIMAL(38,2)) AS revenue_on_out_of_stock_days
FROM @weekly_inventory_fact@ AS f
LEFT JOIN (SELECT DISTINCT store_key, cntry_cd FROM stores) s ON f.store_key = s.store_key
LEFT JOIN (SELECT DISTINCT prod_key, category_name FROM products) p ON f.prod_key = p.prod_key
WHERE f.cal_dt BETWEEN DATE '2022-03-01' AND DATE '2022-08-31'
GROUP BY f.cal_dt, s.cntry_cd, p.category_name
