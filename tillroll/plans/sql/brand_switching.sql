WITH bought AS (
  SELECT household_id, basket_id, product_category, min(transaction_timestamp) AS bought_at,
         CASE WHEN count(DISTINCT brand) > 1 THEN 'Mixed' ELSE min(brand) END AS to_brand
  FROM transaction_lines JOIN products USING (product_id)
  WHERE product_category NOT IN ('COUPON/MISC ITEMS', 'MISC ITEMS', 'COUPON', 'MISCELLANEOUS', 'PHARMACEUTICAL', 'RX CLAIMS')
  GROUP BY ALL
),
moved AS (
  SELECT product_category, to_brand, lag(to_brand) OVER (PARTITION BY household_id, product_category ORDER BY bought_at, basket_id) AS from_brand FROM bought
),
counted AS (SELECT product_category, from_brand, to_brand, count(*) AS moves FROM moved WHERE from_brand IS NOT NULL GROUP BY ALL)
SELECT *, moves / sum(moves) OVER (PARTITION BY product_category, from_brand) AS share FROM counted
