-- The twenty store-product pairs with the most revenue taken on out-of-stock days.
WITH p AS (
  SELECT store_key, prod_key, CAST(SUM(no_stock_impact) AS DECIMAL(38,2)) AS no_stock_impact,
         CAST(SUM(no_stock_instances) AS BIGINT) AS no_stock_instances
  FROM @weekly_inventory_fact@ AS f GROUP BY 1, 2
)
SELECT CAST(rn AS INTEGER) AS rank, store_key, prod_key, no_stock_impact, no_stock_instances FROM (
  SELECT *, ROW_NUMBER() OVER (ORDER BY no_stock_impact DESC, store_key, prod_key) AS rn FROM p WHERE no_stock_impact > 0
) WHERE rn <= 20
