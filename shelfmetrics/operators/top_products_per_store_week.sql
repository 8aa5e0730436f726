-- The five best-selling products by revenue in each store and week.
SELECT yr_wk_num, store_key, CAST(rn AS INTEGER) AS rank, prod_key, total_sales_amt FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY yr_wk_num, store_key ORDER BY total_sales_amt DESC, prod_key ASC) AS rn
  FROM @weekly_inventory_fact@ AS f WHERE total_sales_amt > 0
) WHERE rn <= 5
