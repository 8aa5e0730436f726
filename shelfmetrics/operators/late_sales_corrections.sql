WITH days AS (SELECT DISTINCT cal_dt, yr_wk_num FROM calendar_days WHERE yr_wk_num IS NOT NULL),
ends AS (SELECT yr_wk_num, max(cal_dt) AS week_end_dt FROM days GROUP BY yr_wk_num)
SELECT p.posted_dt, d.yr_wk_num, count(*) AS line_count,
       count(DISTINCT CASE WHEN s.store_key IS NOT NULL AND s.prod_key IS NOT NULL THEN (s.store_key, s.prod_key) END) AS fact_rows,
       sum(s.sales_qty)::DECIMAL(38,2) AS sales_qty, sum(s.sales_amt)::DECIMAL(38,2) AS sales_amt
FROM sales_txn s
JOIN sales_postings p ON p.trans_id = s.trans_id
JOIN days d ON d.cal_dt = s.trans_dt
JOIN ends e ON e.yr_wk_num = d.yr_wk_num
WHERE p.posted_dt > e.week_end_dt
GROUP BY p.posted_dt, d.yr_wk_num
