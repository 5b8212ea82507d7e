WITH merch AS (
  SELECT t.*, p.department, p.brand, p.product_category
  FROM transaction_lines t LEFT JOIN products p USING (product_id)
  WHERE p.product_category IS NULL OR p.product_category NOT IN ('COUPON/MISC ITEMS', 'MISCELLANEOUS', 'COUPON', 'MISC ITEMS', 'PHARMACEUTICAL', 'RX CLAIMS')
),
items AS (SELECT DISTINCT basket_id, department AS item FROM merch WHERE department IS NOT NULL),
sz AS (SELECT basket_id, count(*) AS n FROM items GROUP BY basket_id),
multi AS (SELECT i.* FROM items i JOIN sz USING (basket_id) WHERE n >= 2),
m AS (SELECT count(DISTINCT basket_id) AS m FROM multi),
top AS (SELECT item FROM multi GROUP BY item ORDER BY count(*) DESC, item LIMIT 8),
pairs AS (
  SELECT a.item AS department_1, b.item AS department_2, count(*) AS baskets
  FROM multi a JOIN multi b ON a.basket_id = b.basket_id AND a.item < b.item
  WHERE a.item IN (SELECT item FROM top) AND b.item IN (SELECT item FROM top) GROUP BY ALL
),
a AS (SELECT count(*) AS a FROM multi WHERE item = 'GROCERY')
SELECT CASE WHEN department_1 = 'GROCERY' THEN department_2 ELSE department_1 END AS other_department,
       CAST(baskets AS BIGINT) AS baskets, 100.0 * baskets / a.a AS affinity_pct
FROM pairs, a WHERE department_1 = 'GROCERY' OR department_2 = 'GROCERY'
