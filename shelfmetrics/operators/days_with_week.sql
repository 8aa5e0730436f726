-- Daily fact rows on calendar dates with their business week and week-end date.
WITH cal AS (
  SELECT DISTINCT cal_dt, yr_wk_num FROM calendar_days WHERE cal_dt IS NOT NULL
), wk AS (
  SELECT yr_wk_num, MAX(cal_dt) AS week_end_dt FROM calendar_days WHERE yr_wk_num IS NOT NULL GROUP BY yr_wk_num
)
SELECT d.cal_dt, d.store_key, d.prod_key, c.yr_wk_num, w.week_end_dt
FROM @daily_fact_stage@ AS d
JOIN cal c ON d.cal_dt = c.cal_dt
LEFT JOIN wk w ON c.yr_wk_num = w.yr_wk_num
