-- Stock snapshots dated on or before the run date 2023-06-30.
SELECT * FROM inventory_snap WHERE cal_dt <= DATE '2023-06-30'
