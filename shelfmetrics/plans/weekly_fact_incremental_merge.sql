-- The merged weekly fact equals a full rebuild on the 2023-06-28 cut-off of sales and stock.
WITH cut_sales AS (SELECT * FROM sales_txn WHERE trans_dt <= DATE '2023-06-28'),
cut_inventory AS (SELECT * FROM inventory_snap WHERE cal_dt <= DATE '2023-06-28')
SELECT yr_wk_num, cal_dt, store_key, prod_key, total_sales_qty, total_sales_amt,
       eow_stock_on_hand_qty, no_stock_instances, weeks_of_supply
FROM @weekly_inventory_fact|sales_txn=cut_sales,inventory_snap=cut_inventory@ AS f
