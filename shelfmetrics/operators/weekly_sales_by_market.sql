-- Weekly fact rolled up to market with ratios recomputed from summed parts.
WITH st AS (SELECT store_key, market_key, market_name FROM (SELECT DISTINCT * FROM stores)),
a AS (
  SELECT f.yr_wk_num, st.market_key, st.market_name, CAST(COUNT(*) AS BIGINT) AS item_count,
         CAST(SUM(f.total_sales_qty) AS DECIMAL(38,2)) AS total_sales_qty, CAST(SUM(f.total_sales_amt) AS DECIMAL(38,2)) AS total_sales_amt,
         CAST(SUM(f.total_cost_amt) AS DECIMAL(38,2)) AS total_cost_amt, CAST(SUM(f.no_stock_impact) AS DECIMAL(38,2)) AS no_stock_impact,
         CAST(SUM(f.no_stock_instances) AS BIGINT) AS no_stock_instances
  FROM @weekly_inventory_fact@ AS f LEFT JOIN st ON f.store_key = st.store_key
  GROUP BY 1, 2, 3
)
SELECT *, CAST(total_sales_amt AS DOUBLE) / NULLIF(CAST(total_sales_qty AS DOUBLE), 0) AS avg_sales_price,
       CAST(no_stock_instances AS DOUBLE) / NULLIF(CAST(7 * item_count AS DOUBLE), 0) AS out_of_stock_pct
FROM a
