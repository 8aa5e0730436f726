-- Tables that arrived per batch date: location (shortest, then least url) and earliest arrival time.
WITH q AS (
  SELECT * FROM @landing_parsed_paths@ AS p WHERE file_name IS NOT NULL AND length > 0
), ranked AS (
  SELECT batch_dt, table_name, file_name, url,
         ROW_NUMBER() OVER (PARTITION BY batch_dt, table_name, file_name ORDER BY length(url), url) AS rn
  FROM q
)
SELECT r.batch_dt, r.table_name, r.file_name, r.url, t.arrived_at
FROM ranked r
JOIN (SELECT batch_dt, table_name, file_name, MIN(modification_time) AS arrived_at FROM q GROUP BY ALL) t
  USING (batch_dt, table_name, file_name)
WHERE r.rn = 1
