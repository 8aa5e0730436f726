-- Product pairs in at least twenty transactions, with support, confidence and lift.
WITH t AS (SELECT DISTINCT trans_id, prod_key FROM sales_txn WHERE prod_key IS NOT NULL AND sales_qty > 0),
n AS (SELECT COUNT(DISTINCT trans_id) AS n FROM t),
p AS (SELECT prod_key, COUNT(*) AS c FROM t GROUP BY prod_key),
pairs AS (
  SELECT a.prod_key AS prod_a, b.prod_key AS prod_b, COUNT(*) AS pair_count
  FROM t a JOIN t b ON a.trans_id = b.trans_id AND a.prod_key < b.prod_key
  GROUP BY 1, 2 HAVING COUNT(*) >= 20
)
SELECT prod_a, prod_b, CAST(pair_count AS BIGINT) AS pair_count,
       CAST(pair_count AS DOUBLE) / (SELECT n FROM n) AS support,
       CAST(pair_count AS DOUBLE) / pa.c AS confidence_ab,
       CAST(pair_count AS DOUBLE) / pb.c AS confidence_ba,
       CAST(pair_count AS DOUBLE) * (SELECT n FROM n) / (CAST(pa.c AS DOUBLE) * pb.c) AS lift
FROM pairs JOIN p pa ON pa.prod_key = prod_a JOIN p pb ON pb.prod_key = prod_b
