SELECT 'transaction_lines' AS table_name, 'household_id' AS column_name, CAST(count(DISTINCT household_id) AS BIGINT) AS distinct_values, CAST(count(*) FILTER (WHERE household_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM transaction_lines
UNION ALL
SELECT 'transaction_lines' AS table_name, 'store_id' AS column_name, CAST(count(DISTINCT store_id) AS BIGINT) AS distinct_values, CAST(count(*) FILTER (WHERE store_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM transaction_lines
UNION ALL
SELECT 'transaction_lines' AS table_name, 'basket_id' AS column_name, CAST(count(DISTINCT basket_id) AS BIGINT) AS distinct_values, CAST(count(*) FILTER (WHERE basket_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM transaction_lines
UNION ALL
SELECT 'transaction_lines' AS table_name, 'product_id' AS column_name, CAST(count(DISTINCT product_id) AS BIGINT) AS distinct_values, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM transaction_lines
UNION ALL
SELECT 'demographics' AS table_name, 'household_id' AS column_name, CAST(count(DISTINCT household_id) AS BIGINT) AS distinct_values, CAST(count(*) FILTER (WHERE household_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM demographics
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, CAST(count(DISTINCT product_id) AS BIGINT) AS distinct_values, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM products
UNION ALL
SELECT 'products' AS table_name, 'manufacturer_id' AS column_name, CAST(count(DISTINCT manufacturer_id) AS BIGINT) AS distinct_values, CAST(count(*) FILTER (WHERE manufacturer_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM products
UNION ALL
SELECT 'products' AS table_name, 'department' AS column_name, CAST(count(DISTINCT department) AS BIGINT) AS distinct_values, CAST(count(*) FILTER (WHERE department IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_category' AS column_name, CAST(count(DISTINCT product_category) AS BIGINT) AS distinct_values, CAST(count(*) FILTER (WHERE product_category IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM products
UNION ALL
SELECT 'campaigns' AS table_name, 'campaign_id' AS column_name, CAST(count(DISTINCT campaign_id) AS BIGINT) AS distinct_values, CAST(count(*) FILTER (WHERE campaign_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM campaigns
UNION ALL
SELECT 'campaigns' AS table_name, 'household_id' AS column_name, CAST(count(DISTINCT household_id) AS BIGINT) AS distinct_values, CAST(count(*) FILTER (WHERE household_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM campaigns
UNION ALL
SELECT 'coupons' AS table_name, 'coupon_upc' AS column_name, CAST(count(DISTINCT coupon_upc) AS BIGINT) AS distinct_values, CAST(count(*) FILTER (WHERE coupon_upc IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM coupons
UNION ALL
SELECT 'coupons' AS table_name, 'product_id' AS column_name, CAST(count(DISTINCT product_id) AS BIGINT) AS distinct_values, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM coupons
UNION ALL
SELECT 'coupons' AS table_name, 'campaign_id' AS column_name, CAST(count(DISTINCT campaign_id) AS BIGINT) AS distinct_values, CAST(count(*) FILTER (WHERE campaign_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM coupons
UNION ALL
SELECT 'coupon_redemptions' AS table_name, 'household_id' AS column_name, CAST(count(DISTINCT household_id) AS BIGINT) AS distinct_values, CAST(count(*) FILTER (WHERE household_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM coupon_redemptions
UNION ALL
SELECT 'coupon_redemptions' AS table_name, 'coupon_upc' AS column_name, CAST(count(DISTINCT coupon_upc) AS BIGINT) AS distinct_values, CAST(count(*) FILTER (WHERE coupon_upc IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM coupon_redemptions
UNION ALL
SELECT 'coupon_redemptions' AS table_name, 'campaign_id' AS column_name, CAST(count(DISTINCT campaign_id) AS BIGINT) AS distinct_values, CAST(count(*) FILTER (WHERE campaign_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM coupon_redemptions
UNION ALL
SELECT 'promotions' AS table_name, 'product_id' AS column_name, CAST(count(DISTINCT product_id) AS BIGINT) AS distinct_values, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM promotions
UNION ALL
SELECT 'promotions' AS table_name, 'store_id' AS column_name, CAST(count(DISTINCT store_id) AS BIGINT) AS distinct_values, CAST(count(*) FILTER (WHERE store_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM promotions
UNION ALL
SELECT 'promotions' AS table_name, 'week' AS column_name, CAST(count(DISTINCT week) AS BIGINT) AS distinct_values, CAST(count(*) FILTER (WHERE week IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM promotions
