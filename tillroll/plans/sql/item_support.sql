WITH merch AS (
  SELECT t.*, p.department, p.brand, p.product_category
  FROM transaction_lines t LEFT JOIN products p USING (product_id)
  WHERE p.product_category IS NULL OR p.product_category NOT IN ('COUPON/MISC ITEMS', 'MISCELLANEOUS', 'COUPON', 'MISC ITEMS', 'PHARMACEUTICAL', 'RX CLAIMS')
),
items AS (
  SELECT DISTINCT 'category' AS level, basket_id, product_category AS item FROM merch WHERE product_category IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'department', basket_id, department FROM merch WHERE department IS NOT NULL
),
sz AS (SELECT level, basket_id, count(*) AS n FROM items GROUP BY ALL),
tot AS (SELECT level, count(*) FILTER (WHERE n >= 2) AS nb, count(*) AS wi FROM sz GROUP BY level),
kept AS (SELECT i.* FROM items i JOIN sz USING (level, basket_id) WHERE n >= 2)
SELECT k.level, item, CAST(count(*) AS BIGINT) AS baskets, 100.0 * count(*) / tot.nb AS support_pct,
       CAST(tot.nb AS BIGINT) AS n_baskets, 100.0 * tot.nb / tot.wi AS multi_share_pct
FROM kept k JOIN tot USING (level) GROUP BY k.level, item, tot.nb, tot.wi
