-- Low-stock days: in stock, but holding less than the day's net units sold.
SELECT cal_dt, store_key, prod_key, stock_on_hand_qty, sales_qty,
       CAST(sales_qty - stock_on_hand_qty AS DECIMAL(38,2)) AS shortfall_qty
FROM @daily_fact_stage@ AS d
WHERE low_stock_flg = 1
