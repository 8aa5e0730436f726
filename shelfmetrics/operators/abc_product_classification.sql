-- Pareto classes A (80%), B (95%) and C by cumulative share of chain revenue.
WITH cal AS (SELECT DISTINCT cal_dt FROM calendar_days WHERE cal_dt IS NOT NULL),
prods AS (SELECT DISTINCT prod_key FROM sales_txn WHERE prod_key IS NOT NULL),
rev AS (
  SELECT s.prod_key, CAST(SUM(s.sales_amt) AS DECIMAL(38,2)) AS revenue
  FROM sales_txn s JOIN cal c ON s.trans_dt = c.cal_dt WHERE s.prod_key IS NOT NULL GROUP BY s.prod_key
), r AS (SELECT p.prod_key, rev.revenue FROM prods p LEFT JOIN rev USING (prod_key)),
pos AS (
  SELECT prod_key, revenue,
         CAST(SUM(revenue) OVER (ORDER BY revenue DESC, prod_key ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
           / CAST(SUM(revenue) OVER () AS DOUBLE) AS cum_share
  FROM r WHERE revenue > 0
)
SELECT prod_key, revenue, cum_share, CASE WHEN cum_share <= 0.80 THEN 'A' WHEN cum_share <= 0.95 THEN 'B' ELSE 'C' END AS abc_class FROM pos
UNION ALL
SELECT prod_key, revenue, CAST(NULL AS DOUBLE), 'C' FROM r WHERE NOT COALESCE(revenue > 0, FALSE)
