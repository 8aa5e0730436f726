-- Yearly units sold over average stock held per store and product.
WITH cal AS (SELECT DISTINCT cal_dt, yr_wk_num FROM calendar_days WHERE cal_dt IS NOT NULL),
a AS (
  SELECT CAST(c.yr_wk_num // 100 AS INTEGER) AS business_year, d.store_key, d.prod_key,
         CAST(SUM(d.sales_qty) AS DECIMAL(38,2)) AS units_sold, AVG(CAST(d.stock_on_hand_qty AS DOUBLE)) AS avg_stock,
         CAST(COUNT(d.stock_on_hand_qty) AS BIGINT) AS snapshot_days
  FROM @daily_fact_stage@ AS d JOIN cal c ON d.cal_dt = c.cal_dt
  GROUP BY 1, 2, 3
)
SELECT *, CAST(units_sold AS DOUBLE) / NULLIF(avg_stock, 0) AS turnover FROM a WHERE snapshot_days > 0
