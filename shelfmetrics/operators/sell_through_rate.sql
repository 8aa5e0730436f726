-- Weekly sell-through: units sold against units sold plus closing stock.
SELECT yr_wk_num, store_key, prod_key, total_sales_qty, eow_stock_on_hand_qty,
       CAST(total_sales_qty AS DOUBLE) / NULLIF(CAST(total_sales_qty + eow_stock_on_hand_qty AS DOUBLE), 0) AS sell_through
FROM @weekly_inventory_fact@ AS f
WHERE eow_stock_on_hand_qty IS NOT NULL
