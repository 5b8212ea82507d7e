WITH merch AS (
  SELECT t.*, p.department, p.brand, p.product_category
  FROM transaction_lines t LEFT JOIN products p USING (product_id)
  WHERE p.product_category IS NULL OR p.product_category NOT IN ('COUPON/MISC ITEMS', 'MISCELLANEOUS', 'COUPON', 'MISC ITEMS', 'PHARMACEUTICAL', 'RX CLAIMS')
),
c AS (SELECT product_id, count(DISTINCT basket_id) AS b FROM merch GROUP BY product_id HAVING count(DISTINCT basket_id) >= 100),
top AS (SELECT product_id, b FROM c ORDER BY b DESC, product_id LIMIT 50),
held AS (SELECT DISTINCT basket_id, product_id FROM merch WHERE product_id IN (SELECT product_id FROM top)),
nn AS (SELECT count(DISTINCT basket_id) AS n FROM held),
pairs AS (
  SELECT a.product_id AS p1, b.product_id AS p2, count(*) AS co
  FROM held a JOIN held b ON a.basket_id = b.basket_id AND a.product_id < b.product_id GROUP BY ALL HAVING count(*) >= 10
)
SELECT p1 AS product_1, p2 AS product_2, CAST(co AS BIGINT) AS co_occurrence, co / nn.n::DOUBLE AS support,
       co / t1.b::DOUBLE AS confidence_1_to_2, co / t2.b::DOUBLE AS confidence_2_to_1,
       x1.product_category AS category_1, x2.product_category AS category_2
FROM pairs JOIN top t1 ON t1.product_id = p1 JOIN top t2 ON t2.product_id = p2
     LEFT JOIN products x1 ON x1.product_id = p1 LEFT JOIN products x2 ON x2.product_id = p2, nn
