WITH merch AS (
  SELECT t.*, p.department, p.brand, p.product_category
  FROM transaction_lines t LEFT JOIN products p USING (product_id)
  WHERE p.product_category IS NULL OR p.product_category NOT IN ('COUPON/MISC ITEMS', 'MISCELLANEOUS', 'COUPON', 'MISC ITEMS', 'PHARMACEUTICAL', 'RX CLAIMS')
),
b AS (SELECT basket_id, count(DISTINCT product_category) AS k, sum(round(sales_value * 100)::BIGINT) AS c FROM merch GROUP BY basket_id)
SELECT CAST(count(*) AS BIGINT) AS baskets, avg(k) AS mean_categories, sum(c) / count(*) / 100.0 AS mean_value,
       CAST(count(*) FILTER (WHERE k >= 2) AS BIGINT) AS multi2, 100.0 * count(*) FILTER (WHERE k >= 2) / count(*) AS multi2_pct,
       CAST(count(*) FILTER (WHERE k >= 5) AS BIGINT) AS multi5, 100.0 * count(*) FILTER (WHERE k >= 5) / count(*) AS multi5_pct
FROM b
