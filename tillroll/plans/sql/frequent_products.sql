WITH merch AS (
  SELECT t.*, p.department, p.brand, p.product_category
  FROM transaction_lines t LEFT JOIN products p USING (product_id)
  WHERE p.product_category IS NULL OR p.product_category NOT IN ('COUPON/MISC ITEMS', 'MISCELLANEOUS', 'COUPON', 'MISC ITEMS', 'PHARMACEUTICAL', 'RX CLAIMS')
),
c AS (SELECT product_id, count(DISTINCT basket_id) AS baskets FROM merch GROUP BY product_id HAVING count(DISTINCT basket_id) >= 100)
SELECT c.product_id, CAST(baskets AS BIGINT) AS baskets, p.product_category, p.department, p.brand,
       CAST(row_number() OVER (ORDER BY baskets DESC, c.product_id) AS INTEGER) AS basket_rank
FROM c LEFT JOIN products p USING (product_id)
