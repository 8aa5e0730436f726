-- Dense rank of stores by weekly revenue within their market.
WITH st AS (SELECT store_key, market_key FROM (SELECT DISTINCT * FROM stores)),
rev AS (SELECT yr_wk_num, store_key, CAST(SUM(total_sales_amt) AS DECIMAL(38,2)) AS revenue FROM @weekly_inventory_fact@ AS f GROUP BY 1, 2)
SELECT rev.yr_wk_num, st.market_key, rev.store_key, rev.revenue,
       CAST(DENSE_RANK() OVER (PARTITION BY rev.yr_wk_num, st.market_key ORDER BY rev.revenue DESC) AS INTEGER) AS dense_rank
FROM rev LEFT JOIN st ON rev.store_key = st.store_key
