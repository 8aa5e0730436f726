-- All-or-nothing loads of an export up to the calendar's end: a table with any row over a declared length or NULL in a NOT NULL column stays empty.
WITH store_bad AS (
  SELECT COUNT(*) AS n FROM stores
  WHERE length(store_num) > 30 OR length(store_desc) > 150 OR length(addr) > 500 OR length(city) > 50
     OR length(region) > 100 OR length(cntry_cd) > 30 OR length(cntry_nm) > 150 OR length(postal_zip_cd) > 10
     OR length(prov_state_desc) > 30 OR length(prov_state_cd) > 30 OR length(store_type_cd) > 30
     OR length(store_type_desc) > 150 OR length(market_name) > 150 OR length(submarket_name) > 150
), cal_bad AS (
  SELECT COUNT(*) AS n FROM calendar_days
  WHERE cal_dt IS NULL OR length(cal_type_desc) > 20 OR length(day_of_wk_num) > 30
)
SELECT 'calendar' AS table_name,
       CAST(CASE WHEN (SELECT n FROM cal_bad) > 0 THEN 0 ELSE (SELECT COUNT(*) FROM calendar_days) END AS BIGINT) AS rows_loaded,
       CAST((SELECT n FROM cal_bad) AS BIGINT) AS bad_rows
UNION ALL SELECT 'inventory', (SELECT COUNT(*) FROM inventory_snap WHERE cal_dt <= (SELECT MAX(cal_dt) FROM calendar_days)), 0
UNION ALL SELECT 'product', (SELECT COUNT(*) FROM products), 0
UNION ALL SELECT 'sales', (SELECT COUNT(*) FROM sales_txn WHERE trans_dt <= (SELECT MAX(cal_dt) FROM calendar_days)), 0
UNION ALL SELECT 'store',
       CASE WHEN (SELECT n FROM store_bad) > 0 THEN 0 ELSE (SELECT COUNT(*) FROM stores) END,
       (SELECT n FROM store_bad)
