-- Partition and row counts of the four published outputs (NULL counts as one partition).
SELECT 'weekly_fact' AS table_name, 'cal_dt' AS partition_column,
       CAST(COUNT(DISTINCT cal_dt) + MAX(CASE WHEN cal_dt IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS partition_count,
       CAST(COUNT(*) AS BIGINT) AS row_count
FROM @weekly_inventory_fact@ AS f
UNION ALL
SELECT 'store_dim', 'cntry_cd', COUNT(DISTINCT cntry_cd) + MAX(CASE WHEN cntry_cd IS NULL THEN 1 ELSE 0 END), COUNT(*) FROM stores
UNION ALL
SELECT 'product_dim', 'prod_name', COUNT(DISTINCT prod_name) + MAX(CASE WHEN prod_name IS NULL THEN 1 ELSE 0 END), COUNT(*) FROM products
UNION ALL
SELECT 'calendar_dim', 'week_num', COUNT(DISTINCT wk_num) + MAX(CASE WHEN wk_num IS NULL THEN 1 ELSE 0 END), COUNT(*) FROM calendar_days
