-- Chain-wide weekly units per product from its first week on, with a trailing four-week mean.
WITH idx AS (SELECT yr_wk_num, ROW_NUMBER() OVER (ORDER BY yr_wk_num) AS i FROM (SELECT DISTINCT yr_wk_num FROM calendar_days WHERE yr_wk_num IS NOT NULL)),
u AS (
  SELECT f.prod_key, idx.i, CAST(SUM(f.total_sales_qty) AS DECIMAL(38,2)) AS units
  FROM @weekly_inventory_fact@ AS f JOIN idx USING (yr_wk_num) GROUP BY 1, 2
), first AS (SELECT prod_key, MIN(i) AS i0 FROM u GROUP BY prod_key),
grid AS (SELECT first.prod_key, idx.i, idx.yr_wk_num FROM first JOIN idx ON idx.i >= first.i0),
dense AS (SELECT g.prod_key, g.yr_wk_num, g.i, CAST(COALESCE(u.units, 0) AS DECIMAL(38,2)) AS units FROM grid g LEFT JOIN u USING (prod_key, i))
SELECT prod_key, yr_wk_num, units,
       AVG(CAST(units AS DOUBLE)) OVER (PARTITION BY prod_key ORDER BY i ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS ma4_units
FROM dense
