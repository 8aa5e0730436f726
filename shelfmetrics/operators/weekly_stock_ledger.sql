WITH weeks AS (
  SELECT cal_dt, min(yr_wk_num) AS yr_wk_num FROM calendar_days GROUP BY cal_dt HAVING count(DISTINCT yr_wk_num) = 1),
snaps AS (
  SELECT cal_dt, store_key, prod_key, min(inventory_on_hand_qty) AS on_hand, coalesce(min(waste_qty), 0) AS waste
  FROM (SELECT DISTINCT * FROM inventory_snap
        WHERE store_key IS NOT NULL AND prod_key IS NOT NULL AND inventory_on_hand_qty IS NOT NULL)
  WHERE cal_dt IN (SELECT cal_dt FROM weeks)
  GROUP BY cal_dt, store_key, prod_key HAVING count(*) = 1),
pairs AS (
  SELECT *, lag(cal_dt) OVER w AS before_dt, lag(on_hand) OVER w AS before
  FROM snaps WINDOW w AS (PARTITION BY store_key, prod_key ORDER BY cal_dt)),
compared AS (
  SELECT p.cal_dt, p.store_key, p.prod_key, on_hand, waste, before, coalesce(sum(sales_qty), 0) AS sold
  FROM pairs p LEFT JOIN sales_txn s
    ON s.store_key = p.store_key AND s.prod_key = p.prod_key AND trans_dt > before_dt AND trans_dt <= p.cal_dt
  WHERE before_dt IS NOT NULL GROUP BY ALL),
gaps AS (SELECT *, on_hand - before + sold + waste AS gap FROM compared)
SELECT yr_wk_num, store_key, prod_key,
       min_by(before, cal_dt)::DECIMAL(38,2) AS opening_qty,
       sum(greatest(gap, 0))::DECIMAL(38,2) AS received_qty,
       sum(sold)::DECIMAL(38,2) AS sold_qty,
       sum(waste)::DECIMAL(38,2) AS waste_qty,
       sum(greatest(-gap, 0))::DECIMAL(38,2) AS lost_qty,
       max_by(on_hand, cal_dt)::DECIMAL(38,2) AS closing_qty
FROM gaps JOIN weeks USING (cal_dt) GROUP BY yr_wk_num, store_key, prod_key
