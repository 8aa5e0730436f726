-- Sales lines occurring more than once with all twelve columns equal (NULL equal to NULL).
SELECT trans_id, prod_key, store_key, trans_dt, trans_time, sales_qty, sales_price, sales_amt,
       discount, sales_cost, sales_mgrn, ship_cost, CAST(COUNT(*) AS BIGINT) AS copies
FROM sales_txn
GROUP BY ALL
HAVING COUNT(*) > 1
