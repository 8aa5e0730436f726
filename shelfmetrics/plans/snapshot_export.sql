-- Rows written per snapshot file of the export at 2023-06-30: facts cut off, dimensions whole.
SELECT 'calendar' AS table_name, 'calendar_2023-06-30.csv' AS file_name, CAST(COUNT(*) AS BIGINT) AS row_count, DATE '2023-06-30' AS as_of_dt FROM calendar_days
UNION ALL SELECT 'inventory', 'inventory_2023-06-30.csv', COUNT(*), DATE '2023-06-30' FROM inventory_snap WHERE cal_dt <= DATE '2023-06-30'
UNION ALL SELECT 'product', 'product_2023-06-30.csv', COUNT(*), DATE '2023-06-30' FROM products
UNION ALL SELECT 'sales', 'sales_2023-06-30.csv', COUNT(*), DATE '2023-06-30' FROM sales_txn WHERE trans_dt <= DATE '2023-06-30'
UNION ALL SELECT 'store', 'store_2023-06-30.csv', COUNT(*), DATE '2023-06-30' FROM stores
