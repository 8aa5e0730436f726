-- The five snapshot file names each calendar date requires.
SELECT d.cal_dt AS batch_dt, t.table_name, t.table_name || '_' || strftime(d.cal_dt, '%Y-%m-%d') || '.csv' AS file_name
FROM (SELECT DISTINCT cal_dt FROM calendar_days WHERE cal_dt IS NOT NULL) d,
     (VALUES ('calendar'), ('inventory'), ('product'), ('sales'), ('store')) AS t(table_name)
