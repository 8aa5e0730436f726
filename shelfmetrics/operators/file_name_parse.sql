-- Table, batch date and location recovered from each landed path.
SELECT path, file_name, table_name, batch_dt, url, is_part FROM @landing_parsed_paths@ AS p
