-- Daily stock staging: identical snapshot rows merged, stock levels renamed, flag normalised.
SELECT cal_dt, store_key, prod_key,
       inventory_on_hand_qty AS stock_on_hand_qty,
       inventory_on_order_qty AS ordered_stock_qty,
       CAST(CASE WHEN out_of_stock_flg IS NULL THEN NULL WHEN out_of_stock_flg <> 0 THEN 1 ELSE 0 END AS INTEGER) AS out_of_stock_flg,
       cal_dt AS snapshot_dt
FROM (SELECT DISTINCT * FROM inventory_snap
      WHERE cal_dt IS NOT NULL AND store_key IS NOT NULL AND prod_key IS NOT NULL)
