-- First and last calendar day and day count of each business week.
SELECT yr_wk_num, MIN(cal_dt) AS week_start_dt, MAX(cal_dt) AS week_end_dt,
       CAST(COUNT(DISTINCT cal_dt) AS BIGINT) AS day_count
FROM calendar_days
WHERE yr_wk_num IS NOT NULL
GROUP BY yr_wk_num
