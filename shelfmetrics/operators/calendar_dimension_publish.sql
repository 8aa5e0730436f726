-- Calendar dimension: year, week and month columns renamed, day name dropped.
SELECT cal_dt, cal_type_desc, day_of_wk_num, yr_num AS year_num, wk_num AS week_num,
       yr_wk_num AS year_wk_num, mnth_num AS month_num, yr_mnth_num AS year_month_num,
       qtr_num, yr_qtr_num
FROM calendar_days
