-- Weekly revenue, units and closing stock of country CA between 2022-03-01 and 2022-08-31.
WITH s AS (SELECT store_key FROM (SELECT DISTINCT * FROM stores) WHERE cntry_cd = 'CA')
SELECT f.cal_dt,
       CAST(SUM(f.total_sales_amt) AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(f.total_sales_qty) AS DECIMAL(38,2)) AS units,
       CAST(SUM(f.eow_stock_on_hand_qty) AS DECIMAL(38,2)) AS closing_stock
FROM @weekly_inventory_fact@ AS f
JOIN s ON f.store_key = s.store_key
WHERE f.cal_dt BETWEEN DATE '2022-03-01' AND DATE '2022-08-31'
GROUP BY f.cal_dt
