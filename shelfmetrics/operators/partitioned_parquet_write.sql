-- Stock snapshots as read back from their cal_dt-partitioned copy: every row unchanged.
SELECT cal_dt, store_key, prod_key, inventory_on_hand_qty, inventory_on_order_qty,
       out_of_stock_flg, waste_qty, promotion_flg, next_delivery_dt
FROM inventory_snap
