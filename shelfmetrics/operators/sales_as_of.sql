-- Sales lines dated on or before the run date 2023-06-30.
SELECT * FROM sales_txn WHERE trans_dt <= DATE '2023-06-30'
