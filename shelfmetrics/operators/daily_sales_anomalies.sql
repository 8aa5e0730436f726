-- Store-days whose revenue is three or more sample deviations from the same weekday over eight prior weeks.
WITH rev AS (
  SELECT store_key, trans_dt, CAST(SUM(sales_amt) AS DECIMAL(38,2)) AS revenue FROM sales_txn
  WHERE store_key IS NOT NULL AND trans_dt IS NOT NULL GROUP BY ALL
), f AS (SELECT store_key, MIN(trans_dt) AS first_dt FROM rev GROUP BY store_key),
refs AS (
  SELECT r.store_key, r.trans_dt, r.revenue, r.trans_dt - CAST(7 * k AS INTEGER) AS ref_dt, f.first_dt
  FROM rev r JOIN f USING (store_key), range(1, 9) AS t(k)
), x AS (
  SELECT refs.store_key, refs.trans_dt, refs.revenue, COALESCE(CAST(p.revenue AS DOUBLE), 0.0) AS x
  FROM refs LEFT JOIN rev p ON p.store_key = refs.store_key AND p.trans_dt = refs.ref_dt
  WHERE refs.ref_dt >= refs.first_dt
), st AS (
  SELECT store_key, trans_dt, revenue, COUNT(*) AS n, AVG(x) AS ref_mean, STDDEV_SAMP(x) AS ref_sd
  FROM x GROUP BY store_key, trans_dt, revenue
)
SELECT store_key, trans_dt, revenue, ref_mean, ref_sd, (CAST(revenue AS DOUBLE) - ref_mean) / NULLIF(ref_sd, 0) AS z
FROM st WHERE n >= 4 AND abs((CAST(revenue AS DOUBLE) - ref_mean) / NULLIF(ref_sd, 0)) >= 3
