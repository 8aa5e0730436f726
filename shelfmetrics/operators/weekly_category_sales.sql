-- Weekly units, revenue, cost, margin and closing stock per category and subcategory.
WITH p AS (SELECT prod_key, category_key, category_name, subcategory_key, subcategory_name FROM (SELECT DISTINCT * FROM products)),
a AS (
  SELECT f.yr_wk_num, p.category_key, p.category_name, p.subcategory_key, p.subcategory_name,
         CAST(SUM(f.total_sales_qty) AS DECIMAL(38,2)) AS total_sales_qty, CAST(SUM(f.total_sales_amt) AS DECIMAL(38,2)) AS total_sales_amt,
         CAST(SUM(f.total_cost_amt) AS DECIMAL(38,2)) AS total_cost_amt, CAST(SUM(f.eow_stock_on_hand_qty) AS DECIMAL(38,2)) AS eow_stock_on_hand_qty
  FROM @weekly_inventory_fact@ AS f LEFT JOIN p ON f.prod_key = p.prod_key
  GROUP BY 1, 2, 3, 4, 5
)
SELECT yr_wk_num, category_key, category_name, subcategory_key, subcategory_name, total_sales_qty, total_sales_amt,
       total_cost_amt, CAST(total_sales_amt - total_cost_amt AS DECIMAL(38,2)) AS margin_amt, eow_stock_on_hand_qty
FROM a
