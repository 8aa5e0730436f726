-- Landed paths whose batch file name some calendar date requires.
SELECT path, table_name, batch_dt, length, is_part
FROM @landing_parsed_paths@ AS p
WHERE file_name IN (SELECT file_name FROM @required_files@ AS r)
