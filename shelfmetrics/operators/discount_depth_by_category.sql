-- Discount frequency and depth per category and calendar quarter.
WITH cal AS (SELECT DISTINCT cal_dt, yr_qtr_num FROM calendar_days WHERE cal_dt IS NOT NULL),
p AS (SELECT prod_key, category_key FROM (SELECT DISTINCT * FROM products)),
a AS (
  SELECT c.yr_qtr_num, p.category_key, CAST(COUNT(*) AS BIGINT) AS line_count,
         CAST(COUNT(*) FILTER (WHERE s.discount > 0) AS BIGINT) AS discounted_lines,
         CAST(SUM(s.discount) AS DECIMAL(38,2)) AS discount_amt,
         CAST(SUM(CASE WHEN s.sales_amt IS NOT NULL AND s.discount IS NOT NULL THEN s.sales_amt + s.discount END) AS DECIMAL(38,2)) AS gross_amt
  FROM sales_txn s JOIN cal c ON s.trans_dt = c.cal_dt LEFT JOIN p ON s.prod_key = p.prod_key
  WHERE s.store_key IS NOT NULL AND s.prod_key IS NOT NULL AND s.sales_qty > 0
  GROUP BY 1, 2
)
SELECT *, CAST(discount_amt AS DOUBLE) / NULLIF(CAST(gross_amt AS DOUBLE), 0) AS discount_rate FROM a
