WITH d AS (SELECT max(cal_dt) AS dt FROM inventory_snap),
today AS (
  SELECT store_key, prod_key, min(inventory_on_hand_qty) AS on_hand, min(inventory_on_order_qty) AS on_order
  FROM (SELECT DISTINCT i.* FROM inventory_snap i, d
        WHERE cal_dt = dt AND store_key IS NOT NULL AND prod_key IS NOT NULL AND inventory_on_hand_qty IS NOT NULL)
  GROUP BY store_key, prod_key HAVING count(*) = 1),
seen AS (
  SELECT store_key, prod_key, min(dt) AS first_dt
  FROM (SELECT store_key, prod_key, cal_dt AS dt FROM inventory_snap
        UNION ALL SELECT store_key, prod_key, trans_dt FROM sales_txn)
  GROUP BY store_key, prod_key),
sold AS (
  SELECT store_key, prod_key, sum(sales_qty) AS units
  FROM sales_txn, d WHERE trans_dt > dt - 28 AND trans_dt <= dt GROUP BY store_key, prod_key),
items AS (
  SELECT store_key, prod_key, coalesce(units, 0)::DECIMAL(38,2) AS units_sold,
         least(28, dt - first_dt + 1)::INT AS days_observed,
         (on_hand + coalesce(on_order, 0))::DECIMAL(38,2) AS stock_position
  FROM today JOIN seen USING (store_key, prod_key) LEFT JOIN sold USING (store_key, prod_key), d
  WHERE prod_key IN (SELECT prod_key FROM products WHERE status_code = 1)),
need AS (
  SELECT *, 14 * (units_sold * 100)::HUGEINT - (stock_position * 100)::HUGEINT * days_observed AS lacking,
         100 * days_observed::HUGEINT AS unit
  FROM items)
SELECT store_key, prod_key, units_sold, days_observed, stock_position,
       (CASE WHEN lacking > 0 THEN (lacking + unit - 1) // unit ELSE 0 END)::DECIMAL(38,2) AS order_qty
FROM need
