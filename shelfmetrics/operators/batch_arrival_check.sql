-- Arrival of the five snapshot tables for batch date 2023-03-15, and readiness.
WITH r AS (
  SELECT t.table_name, t.table_name || '_2023-03-15.csv' AS file_name
  FROM (VALUES ('calendar'), ('inventory'), ('product'), ('sales'), ('store')) AS t(table_name)
), a AS (SELECT table_name, url FROM @landing_arrived_tables@ AS x WHERE batch_dt = DATE '2023-03-15'),
j AS (SELECT r.table_name, r.file_name, a.url IS NOT NULL AS arrived, a.url FROM r LEFT JOIN a USING (table_name))
SELECT table_name, file_name, arrived, url, (SELECT COUNT(*) FILTER (WHERE arrived) FROM j) = 5 AS ready FROM j
