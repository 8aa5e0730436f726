-- Table name -> snapshot location for every complete batch.
WITH ready AS (SELECT batch_dt FROM @batch_status_history@ AS s WHERE ready)
SELECT a.batch_dt, map(list(a.table_name ORDER BY a.table_name), list(a.url ORDER BY a.table_name)) AS manifest
FROM @landing_arrived_tables@ AS a
WHERE a.batch_dt IN (SELECT batch_dt FROM ready)
GROUP BY a.batch_dt
