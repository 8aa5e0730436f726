-- For each calendar date: tables arrived out of five, and readiness.
SELECT r.batch_dt, CAST(COUNT(a.table_name) AS INTEGER) AS tables_arrived, COUNT(a.table_name) = 5 AS ready
FROM @required_files@ AS r
LEFT JOIN @landing_arrived_tables@ AS a ON a.batch_dt = r.batch_dt AND a.table_name = r.table_name
GROUP BY r.batch_dt
