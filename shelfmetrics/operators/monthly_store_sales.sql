-- Calendar-month lines, transactions, units, revenue, cost and margin per store.
WITH cal AS (SELECT DISTINCT cal_dt, yr_mnth_num FROM calendar_days WHERE cal_dt IS NOT NULL),
a AS (
  SELECT c.yr_mnth_num, s.store_key, CAST(COUNT(*) AS BIGINT) AS line_count,
         CAST(COUNT(DISTINCT s.trans_id) AS BIGINT) AS transaction_count,
         CAST(SUM(s.sales_qty) AS DECIMAL(38,2)) AS sales_qty, CAST(SUM(s.sales_amt) AS DECIMAL(38,2)) AS sales_amt,
         CAST(SUM(s.sales_cost) AS DECIMAL(38,2)) AS sales_cost
  FROM sales_txn s JOIN cal c ON s.trans_dt = c.cal_dt
  WHERE s.store_key IS NOT NULL AND s.prod_key IS NOT NULL
  GROUP BY 1, 2
)
SELECT *, CAST(sales_amt - sales_cost AS DECIMAL(38,2)) AS margin_amt FROM a
