SELECT 'transaction_lines' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transaction_lines)) AS BIGINT) AS repeated_rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM transaction_lines)) AS distinct_rows FROM transaction_lines
UNION ALL
SELECT 'demographics' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM demographics)) AS BIGINT) AS repeated_rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM demographics)) AS distinct_rows FROM demographics
UNION ALL
SELECT 'products' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS BIGINT) AS repeated_rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM products)) AS distinct_rows FROM products
UNION ALL
SELECT 'campaigns' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM campaigns)) AS BIGINT) AS repeated_rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM campaigns)) AS distinct_rows FROM campaigns
UNION ALL
SELECT 'campaign_descriptions' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM campaign_descriptions)) AS BIGINT) AS repeated_rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM campaign_descriptions)) AS distinct_rows FROM campaign_descriptions
UNION ALL
SELECT 'coupons' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM coupons)) AS BIGINT) AS repeated_rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM coupons)) AS distinct_rows FROM coupons
UNION ALL
SELECT 'coupon_redemptions' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM coupon_redemptions)) AS BIGINT) AS repeated_rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM coupon_redemptions)) AS distinct_rows FROM coupon_redemptions
UNION ALL
SELECT 'promotions' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM promotions)) AS BIGINT) AS repeated_rows, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM promotions)) AS distinct_rows FROM promotions
