-- Required snapshot files of each calendar date that have not arrived.
SELECT r.batch_dt, r.table_name, r.file_name
FROM @required_files@ AS r
WHERE NOT EXISTS (SELECT 1 FROM @landing_arrived_tables@ AS a WHERE a.batch_dt = r.batch_dt AND a.table_name = r.table_name)
