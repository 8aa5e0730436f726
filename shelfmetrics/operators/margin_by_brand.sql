-- Revenue, cost and margin rate per brand and business year.
WITH cal AS (SELECT DISTINCT cal_dt, yr_wk_num FROM calendar_days WHERE cal_dt IS NOT NULL),
p AS (SELECT prod_key, brand_name FROM (SELECT DISTINCT * FROM products)),
a AS (
  SELECT CAST(c.yr_wk_num // 100 AS INTEGER) AS business_year, p.brand_name,
         CAST(SUM(s.sales_amt) AS DECIMAL(38,2)) AS sales_amt, CAST(SUM(s.sales_cost) AS DECIMAL(38,2)) AS sales_cost
  FROM sales_txn s JOIN cal c ON s.trans_dt = c.cal_dt LEFT JOIN p ON s.prod_key = p.prod_key
  WHERE s.store_key IS NOT NULL AND s.prod_key IS NOT NULL
  GROUP BY 1, 2
)
SELECT business_year, brand_name, sales_amt, sales_cost, CAST(sales_amt - sales_cost AS DECIMAL(38,2)) AS margin_amt,
       CAST(sales_amt - sales_cost AS DOUBLE) / NULLIF(CAST(sales_amt AS DOUBLE), 0) AS margin_pct
FROM a
