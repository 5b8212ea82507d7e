WITH merch AS (
  SELECT t.*, p.product_category
  FROM transaction_lines t LEFT JOIN products p USING (product_id)
  WHERE p.product_category IS NULL OR p.product_category NOT IN ('COUPON/MISC ITEMS', 'MISCELLANEOUS', 'COUPON', 'MISC ITEMS', 'PHARMACEUTICAL', 'RX CLAIMS')
),
trips AS (
  SELECT household_id, basket_id, min(transaction_timestamp) AS began, list_distinct(list(product_category)) AS items
  FROM merch GROUP BY ALL
),
runs AS (
  SELECT items AS i1, lead(items, 1) OVER w AS i2, lead(items, 2) OVER w AS i3, row_number() OVER () AS id
  FROM trips WHERE len(items) > 0
  WINDOW w AS (PARTITION BY household_id ORDER BY began, basket_id)
),
n AS (SELECT count(i2) AS n2, count(i3) AS n3 FROM runs),
s1 AS (SELECT id, i2, i3, unnest(i1) AS a FROM runs WHERE i2 IS NOT NULL),
s2 AS (SELECT id, i3, a, unnest(i2) AS b FROM s1),
one AS (SELECT a, count(*) AS held FROM s1 GROUP BY a),
two AS (SELECT a, b, count(*) AS windows, count(i3) AS held FROM s2 GROUP BY a, b),
often AS (SELECT a, b FROM two, n WHERE 100 * held >= n3),
three AS (SELECT a, b, c, count(*) AS windows FROM (SELECT a, b, unnest(i3) AS c FROM s2 SEMI JOIN often USING (a, b) WHERE i3 IS NOT NULL) GROUP BY a, b, c)
SELECT a AS antecedent, b AS consequent, 2 AS length, windows, windows / n2 AS support, windows / one.held AS confidence
FROM two JOIN one USING (a), n WHERE 100 * windows >= n2
UNION ALL
SELECT a || ' > ' || b, c, 3, three.windows, three.windows / n3, three.windows / two.held
FROM three JOIN two USING (a, b), n WHERE 100 * three.windows >= n3
