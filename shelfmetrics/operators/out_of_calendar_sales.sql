-- Sales dates the calendar lacks, with line counts, revenue and position relative to the calendar.
WITH b AS (SELECT MIN(cal_dt) AS lo, MAX(cal_dt) AS hi FROM calendar_days)
SELECT trans_dt, CAST(COUNT(*) AS BIGINT) AS line_count, CAST(SUM(sales_amt) AS DECIMAL(38,2)) AS sales_amt,
       CASE WHEN trans_dt IS NULL THEN 'null'
            WHEN trans_dt < (SELECT lo FROM b) THEN 'before'
            WHEN trans_dt > (SELECT hi FROM b) THEN 'after'
            ELSE 'gap' END AS position
FROM sales_txn
WHERE trans_dt IS NULL OR trans_dt NOT IN (SELECT cal_dt FROM calendar_days WHERE cal_dt IS NOT NULL)
GROUP BY trans_dt
