-- Revenue and lines by country and quarter, per country, and in total.
WITH cal AS (SELECT DISTINCT cal_dt, yr_qtr_num FROM calendar_days WHERE cal_dt IS NOT NULL),
st AS (SELECT store_key, cntry_cd FROM (SELECT DISTINCT * FROM stores)),
j AS (
  SELECT st.cntry_cd, c.yr_qtr_num, s.sales_amt
  FROM sales_txn s JOIN cal c ON s.trans_dt = c.cal_dt LEFT JOIN st ON s.store_key = st.store_key
  WHERE s.store_key IS NOT NULL AND s.prod_key IS NOT NULL
)
SELECT CASE GROUPING(cntry_cd, yr_qtr_num) WHEN 0 THEN 'country_quarter' WHEN 1 THEN 'country' ELSE 'total' END AS level,
       cntry_cd, yr_qtr_num, CAST(COUNT(*) AS BIGINT) AS line_count, CAST(SUM(sales_amt) AS DECIMAL(38,2)) AS sales_amt
FROM j GROUP BY ROLLUP (cntry_cd, yr_qtr_num)
