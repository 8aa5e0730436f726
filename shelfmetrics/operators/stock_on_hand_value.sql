-- Stock valued at the day's weighted selling price, on snapshot days with non-zero sales.
SELECT cal_dt, store_key, prod_key, stock_on_hand_qty,
       CAST(sales_amt AS DOUBLE) / CAST(sales_qty AS DOUBLE) AS unit_price,
       stock_on_hand_amt
FROM @daily_fact_stage@ AS d
WHERE snapshot_dt IS NOT NULL AND stock_on_hand_qty IS NOT NULL
  AND sales_amt IS NOT NULL AND sales_qty IS NOT NULL AND sales_qty <> 0
