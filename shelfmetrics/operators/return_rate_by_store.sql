-- Units sold and returned per store and calendar month, and the return rate.
WITH cal AS (SELECT DISTINCT cal_dt, yr_mnth_num FROM calendar_days WHERE cal_dt IS NOT NULL),
a AS (
  SELECT c.yr_mnth_num, s.store_key,
         CAST(COALESCE(SUM(s.sales_qty) FILTER (WHERE s.sales_qty > 0), 0) AS DECIMAL(38,2)) AS sold_qty,
         CAST(COALESCE(-SUM(s.sales_qty) FILTER (WHERE s.sales_qty < 0), 0) AS DECIMAL(38,2)) AS returned_qty
  FROM sales_txn s JOIN cal c ON s.trans_dt = c.cal_dt
  WHERE s.store_key IS NOT NULL
  GROUP BY 1, 2
)
SELECT *, CAST(returned_qty AS DOUBLE) / NULLIF(CAST(sold_qty AS DOUBLE), 0) AS return_rate FROM a
