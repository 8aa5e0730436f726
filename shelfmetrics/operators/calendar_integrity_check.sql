-- Calendar problems: duplicate or missing dates, short or split weeks, inconsistent derived fields.
WITH d AS (SELECT DISTINCT cal_dt FROM calendar_days WHERE cal_dt IS NOT NULL),
b AS (SELECT MIN(cal_dt) AS lo, MAX(cal_dt) AS hi FROM calendar_days),
w AS (
  SELECT yr_wk_num, COUNT(DISTINCT cal_dt) AS n, MIN(cal_dt) AS lo, MAX(cal_dt) AS hi
  FROM calendar_days WHERE yr_wk_num IS NOT NULL AND cal_dt IS NOT NULL GROUP BY yr_wk_num
)
SELECT 'duplicate_date' AS "check", cal_dt, CAST(NULL AS INTEGER) AS yr_wk_num, CAST(COUNT(*) AS BIGINT) AS detail
FROM calendar_days WHERE cal_dt IS NOT NULL GROUP BY cal_dt HAVING COUNT(*) > 1
UNION ALL
SELECT 'missing_date', CAST(g.dt AS DATE), NULL, NULL
FROM b, generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(dt)
WHERE CAST(g.dt AS DATE) NOT IN (SELECT cal_dt FROM d)
UNION ALL
SELECT 'short_week', NULL, yr_wk_num, n FROM w
WHERE n < 7 AND yr_wk_num <> (SELECT MIN(yr_wk_num) FROM w) AND yr_wk_num <> (SELECT MAX(yr_wk_num) FROM w)
UNION ALL
SELECT 'split_week', NULL, yr_wk_num, NULL FROM w WHERE date_diff('day', lo, hi) + 1 <> n
UNION ALL
SELECT DISTINCT 'bad_derived', cal_dt, NULL, NULL FROM calendar_days
WHERE NOT COALESCE(yr_mnth_num = yr_num * 100 + mnth_num, FALSE) OR NOT COALESCE(yr_qtr_num = yr_num * 10 + qtr_num, FALSE)
