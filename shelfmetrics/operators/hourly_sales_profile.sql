-- Transactions, lines and revenue by store, weekday and hour of day.
WITH cal AS (SELECT DISTINCT cal_dt, day_of_wk_num FROM calendar_days WHERE cal_dt IS NOT NULL)
SELECT s.store_key, c.day_of_wk_num, CAST(s.trans_time // 100 AS INTEGER) AS hour,
       CAST(COUNT(DISTINCT s.trans_id) AS BIGINT) AS transactions, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(s.sales_amt) AS DECIMAL(38,2)) AS revenue
FROM sales_txn s JOIN cal c ON s.trans_dt = c.cal_dt
WHERE s.store_key IS NOT NULL AND s.trans_time IS NOT NULL
GROUP BY 1, 2, 3
