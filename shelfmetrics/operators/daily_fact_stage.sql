-- Daily fact: daily sales full-outer-joined to daily stock, with stock flags and stock value.
WITH ds AS (
  SELECT trans_dt AS cal_dt, store_key, prod_key,
         CAST(SUM(sales_qty) AS DECIMAL(38,2)) AS sales_qty,
         CAST(SUM(sales_amt) AS DECIMAL(38,2)) AS sales_amt,
         CAST(SUM(sales_cost) AS DECIMAL(38,2)) AS cost_amt
  FROM sales_txn
  WHERE trans_dt IS NOT NULL AND store_key IS NOT NULL AND prod_key IS NOT NULL
  GROUP BY trans_dt, store_key, prod_key
), di AS (
  SELECT cal_dt, store_key, prod_key,
         inventory_on_hand_qty AS stock_on_hand_qty,
         inventory_on_order_qty AS ordered_stock_qty,
         CASE WHEN out_of_stock_flg IS NULL THEN NULL WHEN out_of_stock_flg <> 0 THEN 1 ELSE 0 END AS out_of_stock_flg,
         cal_dt AS snapshot_dt
  FROM (SELECT DISTINCT * FROM inventory_snap
        WHERE cal_dt IS NOT NULL AND store_key IS NOT NULL AND prod_key IS NOT NULL)
), j AS (
  SELECT COALESCE(s.cal_dt, i.cal_dt) AS cal_dt,
         COALESCE(s.store_key, i.store_key) AS store_key,
         COALESCE(s.prod_key, i.prod_key) AS prod_key,
         CASE WHEN s.cal_dt IS NULL THEN CAST(0 AS DECIMAL(38,2)) ELSE s.sales_qty END AS sales_qty,
         CASE WHEN s.cal_dt IS NULL THEN CAST(0 AS DECIMAL(38,2)) ELSE s.sales_amt END AS sales_amt,
         CASE WHEN s.cal_dt IS NULL THEN CAST(0 AS DECIMAL(38,2)) ELSE s.cost_amt END AS cost_amt,
         i.stock_on_hand_qty, i.ordered_stock_qty, i.snapshot_dt,
         CAST(COALESCE(i.out_of_stock_flg, 0) AS INTEGER) AS out_of_stock_flg
  FROM ds s FULL OUTER JOIN di i
    ON s.cal_dt = i.cal_dt AND s.store_key = i.store_key AND s.prod_key = i.prod_key
), v AS (
  SELECT *,
         CAST(stock_on_hand_qty * 100 AS HUGEINT) * CAST(sales_amt * 100 AS HUGEINT) * 10000 AS num,
         CAST(sales_qty * 100 AS HUGEINT) AS den
  FROM j
)
SELECT cal_dt, store_key, prod_key, sales_qty, sales_amt, cost_amt,
       stock_on_hand_qty, ordered_stock_qty, snapshot_dt, out_of_stock_flg,
       CAST(CASE WHEN out_of_stock_flg = 0 AND stock_on_hand_qty < sales_qty THEN 1 ELSE 0 END AS INTEGER) AS low_stock_flg,
       CAST(CAST(sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(NULLIF(den, 0)))) AS DECIMAL(32,0))
            * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,6)) AS stock_on_hand_amt
FROM v
