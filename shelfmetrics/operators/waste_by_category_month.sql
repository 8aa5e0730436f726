-- Units written off per category and calendar month (distinct snapshot and product rows).
WITH snaps AS (SELECT DISTINCT * FROM inventory_snap WHERE cal_dt IS NOT NULL AND store_key IS NOT NULL AND prod_key IS NOT NULL),
cal AS (SELECT DISTINCT cal_dt, yr_mnth_num FROM calendar_days WHERE cal_dt IS NOT NULL),
p AS (SELECT prod_key, category_key FROM (SELECT DISTINCT * FROM products))
SELECT c.yr_mnth_num, p.category_key, CAST(SUM(s.waste_qty) AS DECIMAL(38,2)) AS waste_qty,
       CAST(COUNT(*) FILTER (WHERE s.waste_qty > 0) AS BIGINT) AS waste_days
FROM snaps s JOIN cal c ON s.cal_dt = c.cal_dt LEFT JOIN p ON s.prod_key = p.prod_key
GROUP BY c.yr_mnth_num, p.category_key
