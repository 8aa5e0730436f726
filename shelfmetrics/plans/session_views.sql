-- Row counts of the eleven SQL names: five sources, three dimensions, three daily staging tables.
SELECT 'sales' AS view_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM sales_txn
UNION ALL SELECT 'inventory', COUNT(*) FROM inventory_snap
UNION ALL SELECT 'store', COUNT(*) FROM stores
UNION ALL SELECT 'product', COUNT(*) FROM products
UNION ALL SELECT 'calendar', COUNT(*) FROM calendar_days
UNION ALL SELECT 'store_dim', COUNT(*) FROM stores
UNION ALL SELECT 'product_dim', COUNT(*) FROM products
UNION ALL SELECT 'calendar_dim', COUNT(*) FROM calendar_days
UNION ALL SELECT 'daily_sale_stg_df', COUNT(*) FROM @daily_sales_stage@ AS a
UNION ALL SELECT 'daily_inventory_stg_df', COUNT(*) FROM @daily_inventory_stage@ AS b
UNION ALL SELECT 'final_daily_sale_stg_df', COUNT(*) FROM @daily_fact_stage@ AS c
