-- Weekly fact joined to store, product and calendar attributes (distinct dimension rows).
WITH s AS (SELECT store_key, store_desc, region, cntry_cd FROM (SELECT DISTINCT * FROM stores)),
p AS (SELECT prod_key, prod_name, brand_name, category_name FROM (SELECT DISTINCT * FROM products)),
c AS (SELECT cal_dt, yr_num, mnth_num FROM (SELECT DISTINCT * FROM calendar_days))
SELECT f.yr_wk_num, f.cal_dt, f.store_key, f.prod_key, f.total_sales_qty, f.total_sales_amt,
       f.eow_stock_on_hand_qty, s.store_desc, s.region, s.cntry_cd, p.prod_name, p.brand_name,
       p.category_name, c.yr_num, c.mnth_num
FROM @weekly_inventory_fact@ AS f
LEFT JOIN s ON f.store_key = s.store_key
LEFT JOIN p ON f.prod_key = p.prod_key
LEFT JOIN c ON f.cal_dt = c.cal_dt
