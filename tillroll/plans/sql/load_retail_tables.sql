WITH r AS (
  SELECT 'transaction_lines' AS table_name, count(*) AS n, 11 AS c FROM transaction_lines
  UNION ALL SELECT 'demographics', count(*), 8 FROM demographics
  UNION ALL SELECT 'products', count(*), 7 FROM products
  UNION ALL SELECT 'campaigns', count(*), 2 FROM campaigns
  UNION ALL SELECT 'campaign_descriptions', count(*), 4 FROM campaign_descriptions
  UNION ALL SELECT 'coupons', count(*), 3 FROM coupons
  UNION ALL SELECT 'coupon_redemptions', count(*), 4 FROM coupon_redemptions
  UNION ALL SELECT 'promotions', count(*), 5 FROM promotions
)
SELECT table_name, CAST(n AS BIGINT) AS row_count, CAST(c AS INTEGER) AS column_count,
       CASE WHEN n > 1000000 THEN 'Large' WHEN n > 10000 THEN 'Medium' ELSE 'Small' END AS size_class
FROM r
