-- Declared column types of the eight tables are listed per column.
WITH s_transaction_lines AS (SELECT count(*) AS r, count(*) FILTER (WHERE NOT (household_id IS NULL OR store_id IS NULL OR basket_id IS NULL OR product_id IS NULL OR quantity IS NULL OR (sales_value IS NULL OR isnan(sales_value)) OR (retail_disc IS NULL OR isnan(retail_disc)) OR (coupon_disc IS NULL OR isnan(coupon_disc)) OR (coupon_match_disc IS NULL OR isnan(coupon_match_disc)) OR week IS NULL OR transaction_timestamp IS NULL)) AS k, count(*) FILTER (WHERE household_id IS NULL) AS n0, count(*) FILTER (WHERE store_id IS NULL) AS n1, count(*) FILTER (WHERE basket_id IS NULL) AS n2, count(*) FILTER (WHERE product_id IS NULL) AS n3, count(*) FILTER (WHERE quantity IS NULL) AS n4, count(*) FILTER (WHERE (sales_value IS NULL OR isnan(sales_value))) AS n5, count(*) FILTER (WHERE (retail_disc IS NULL OR isnan(retail_disc))) AS n6, count(*) FILTER (WHERE (coupon_disc IS NULL OR isnan(coupon_disc))) AS n7, count(*) FILTER (WHERE (coupon_match_disc IS NULL OR isnan(coupon_match_disc))) AS n8, count(*) FILTER (WHERE week IS NULL) AS n9, count(*) FILTER (WHERE transaction_timestamp IS NULL) AS n10 FROM transaction_lines),
s_demographics AS (SELECT count(*) AS r, count(*) FILTER (WHERE NOT (household_id IS NULL OR age IS NULL OR income IS NULL OR home_ownership IS NULL OR marital_status IS NULL OR household_size IS NULL OR household_comp IS NULL OR kids_count IS NULL)) AS k, count(*) FILTER (WHERE household_id IS NULL) AS n0, count(*) FILTER (WHERE age IS NULL) AS n1, count(*) FILTER (WHERE income IS NULL) AS n2, count(*) FILTER (WHERE home_ownership IS NULL) AS n3, count(*) FILTER (WHERE marital_status IS NULL) AS n4, count(*) FILTER (WHERE household_size IS NULL) AS n5, count(*) FILTER (WHERE household_comp IS NULL) AS n6, count(*) FILTER (WHERE kids_count IS NULL) AS n7 FROM demographics),
s_products AS (SELECT count(*) AS r, count(*) FILTER (WHERE NOT (product_id IS NULL OR manufacturer_id IS NULL OR department IS NULL OR brand IS NULL OR product_category IS NULL OR product_type IS NULL OR package_size IS NULL)) AS k, count(*) FILTER (WHERE product_id IS NULL) AS n0, count(*) FILTER (WHERE manufacturer_id IS NULL) AS n1, count(*) FILTER (WHERE department IS NULL) AS n2, count(*) FILTER (WHERE brand IS NULL) AS n3, count(*) FILTER (WHERE product_category IS NULL) AS n4, count(*) FILTER (WHERE product_type IS NULL) AS n5, count(*) FILTER (WHERE package_size IS NULL) AS n6 FROM products),
s_campaigns AS (SELECT count(*) AS r, count(*) FILTER (WHERE NOT (campaign_id IS NULL OR household_id IS NULL)) AS k, count(*) FILTER (WHERE campaign_id IS NULL) AS n0, count(*) FILTER (WHERE household_id IS NULL) AS n1 FROM campaigns),
s_campaign_descriptions AS (SELECT count(*) AS r, count(*) FILTER (WHERE NOT (campaign_id IS NULL OR campaign_type IS NULL OR start_date IS NULL OR end_date IS NULL)) AS k, count(*) FILTER (WHERE campaign_id IS NULL) AS n0, count(*) FILTER (WHERE campaign_type IS NULL) AS n1, count(*) FILTER (WHERE start_date IS NULL) AS n2, count(*) FILTER (WHERE end_date IS NULL) AS n3 FROM campaign_descriptions),
s_coupons AS (SELECT count(*) AS r, count(*) FILTER (WHERE NOT (coupon_upc IS NULL OR product_id IS NULL OR campaign_id IS NULL)) AS k, count(*) FILTER (WHERE coupon_upc IS NULL) AS n0, count(*) FILTER (WHERE product_id IS NULL) AS n1, count(*) FILTER (WHERE campaign_id IS NULL) AS n2 FROM coupons),
s_coupon_redemptions AS (SELECT count(*) AS r, count(*) FILTER (WHERE NOT (household_id IS NULL OR coupon_upc IS NULL OR campaign_id IS NULL OR redemption_date IS NULL)) AS k, count(*) FILTER (WHERE household_id IS NULL) AS n0, count(*) FILTER (WHERE coupon_upc IS NULL) AS n1, count(*) FILTER (WHERE campaign_id IS NULL) AS n2, count(*) FILTER (WHERE redemption_date IS NULL) AS n3 FROM coupon_redemptions),
s_promotions AS (SELECT count(*) AS r, count(*) FILTER (WHERE NOT (product_id IS NULL OR store_id IS NULL OR display_location IS NULL OR mailer_location IS NULL OR week IS NULL)) AS k, count(*) FILTER (WHERE product_id IS NULL) AS n0, count(*) FILTER (WHERE store_id IS NULL) AS n1, count(*) FILTER (WHERE display_location IS NULL) AS n2, count(*) FILTER (WHERE mailer_location IS NULL) AS n3, count(*) FILTER (WHERE week IS NULL) AS n4 FROM promotions)
SELECT 'transaction_lines' AS table_name, 'household_id' AS column_name, 'BIGINT' AS data_type, CAST(n0 AS BIGINT) AS null_count, 100.0 * (r - n0) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 + n4 + n5 + n6 + n7 + n8 + n9 + n10 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_transaction_lines
  UNION ALL SELECT 'transaction_lines' AS table_name, 'store_id' AS column_name, 'BIGINT' AS data_type, CAST(n1 AS BIGINT) AS null_count, 100.0 * (r - n1) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 + n4 + n5 + n6 + n7 + n8 + n9 + n10 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_transaction_lines
  UNION ALL SELECT 'transaction_lines' AS table_name, 'basket_id' AS column_name, 'BIGINT' AS data_type, CAST(n2 AS BIGINT) AS null_count, 100.0 * (r - n2) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 + n4 + n5 + n6 + n7 + n8 + n9 + n10 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_transaction_lines
  UNION ALL SELECT 'transaction_lines' AS table_name, 'product_id' AS column_name, 'BIGINT' AS data_type, CAST(n3 AS BIGINT) AS null_count, 100.0 * (r - n3) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 + n4 + n5 + n6 + n7 + n8 + n9 + n10 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_transaction_lines
  UNION ALL SELECT 'transaction_lines' AS table_name, 'quantity' AS column_name, 'BIGINT' AS data_type, CAST(n4 AS BIGINT) AS null_count, 100.0 * (r - n4) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 + n4 + n5 + n6 + n7 + n8 + n9 + n10 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_transaction_lines
  UNION ALL SELECT 'transaction_lines' AS table_name, 'sales_value' AS column_name, 'DOUBLE' AS data_type, CAST(n5 AS BIGINT) AS null_count, 100.0 * (r - n5) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 + n4 + n5 + n6 + n7 + n8 + n9 + n10 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_transaction_lines
  UNION ALL SELECT 'transaction_lines' AS table_name, 'retail_disc' AS column_name, 'DOUBLE' AS data_type, CAST(n6 AS BIGINT) AS null_count, 100.0 * (r - n6) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 + n4 + n5 + n6 + n7 + n8 + n9 + n10 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_transaction_lines
  UNION ALL SELECT 'transaction_lines' AS table_name, 'coupon_disc' AS column_name, 'DOUBLE' AS data_type, CAST(n7 AS BIGINT) AS null_count, 100.0 * (r - n7) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 + n4 + n5 + n6 + n7 + n8 + n9 + n10 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_transaction_lines
  UNION ALL SELECT 'transaction_lines' AS table_name, 'coupon_match_disc' AS column_name, 'DOUBLE' AS data_type, CAST(n8 AS BIGINT) AS null_count, 100.0 * (r - n8) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 + n4 + n5 + n6 + n7 + n8 + n9 + n10 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_transaction_lines
  UNION ALL SELECT 'transaction_lines' AS table_name, 'week' AS column_name, 'BIGINT' AS data_type, CAST(n9 AS BIGINT) AS null_count, 100.0 * (r - n9) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 + n4 + n5 + n6 + n7 + n8 + n9 + n10 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_transaction_lines
  UNION ALL SELECT 'transaction_lines' AS table_name, 'transaction_timestamp' AS column_name, 'TIMESTAMP_NTZ' AS data_type, CAST(n10 AS BIGINT) AS null_count, 100.0 * (r - n10) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 + n4 + n5 + n6 + n7 + n8 + n9 + n10 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_transaction_lines
UNION ALL SELECT 'demographics' AS table_name, 'household_id' AS column_name, 'BIGINT' AS data_type, CAST(n0 AS BIGINT) AS null_count, 100.0 * (r - n0) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 + n4 + n5 + n6 + n7 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_demographics
  UNION ALL SELECT 'demographics' AS table_name, 'age' AS column_name, 'STRING' AS data_type, CAST(n1 AS BIGINT) AS null_count, 100.0 * (r - n1) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 + n4 + n5 + n6 + n7 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_demographics
  UNION ALL SELECT 'demographics' AS table_name, 'income' AS column_name, 'STRING' AS data_type, CAST(n2 AS BIGINT) AS null_count, 100.0 * (r - n2) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 + n4 + n5 + n6 + n7 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_demographics
  UNION ALL SELECT 'demographics' AS table_name, 'home_ownership' AS column_name, 'STRING' AS data_type, CAST(n3 AS BIGINT) AS null_count, 100.0 * (r - n3) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 + n4 + n5 + n6 + n7 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_demographics
  UNION ALL SELECT 'demographics' AS table_name, 'marital_status' AS column_name, 'STRING' AS data_type, CAST(n4 AS BIGINT) AS null_count, 100.0 * (r - n4) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 + n4 + n5 + n6 + n7 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_demographics
  UNION ALL SELECT 'demographics' AS table_name, 'household_size' AS column_name, 'STRING' AS data_type, CAST(n5 AS BIGINT) AS null_count, 100.0 * (r - n5) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 + n4 + n5 + n6 + n7 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_demographics
  UNION ALL SELECT 'demographics' AS table_name, 'household_comp' AS column_name, 'STRING' AS data_type, CAST(n6 AS BIGINT) AS null_count, 100.0 * (r - n6) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 + n4 + n5 + n6 + n7 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_demographics
  UNION ALL SELECT 'demographics' AS table_name, 'kids_count' AS column_name, 'STRING' AS data_type, CAST(n7 AS BIGINT) AS null_count, 100.0 * (r - n7) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 + n4 + n5 + n6 + n7 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_demographics
UNION ALL SELECT 'products' AS table_name, 'product_id' AS column_name, 'BIGINT' AS data_type, CAST(n0 AS BIGINT) AS null_count, 100.0 * (r - n0) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 + n4 + n5 + n6 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_products
  UNION ALL SELECT 'products' AS table_name, 'manufacturer_id' AS column_name, 'BIGINT' AS data_type, CAST(n1 AS BIGINT) AS null_count, 100.0 * (r - n1) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 + n4 + n5 + n6 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_products
  UNION ALL SELECT 'products' AS table_name, 'department' AS column_name, 'STRING' AS data_type, CAST(n2 AS BIGINT) AS null_count, 100.0 * (r - n2) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 + n4 + n5 + n6 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_products
  UNION ALL SELECT 'products' AS table_name, 'brand' AS column_name, 'STRING' AS data_type, CAST(n3 AS BIGINT) AS null_count, 100.0 * (r - n3) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 + n4 + n5 + n6 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_products
  UNION ALL SELECT 'products' AS table_name, 'product_category' AS column_name, 'STRING' AS data_type, CAST(n4 AS BIGINT) AS null_count, 100.0 * (r - n4) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 + n4 + n5 + n6 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_products
  UNION ALL SELECT 'products' AS table_name, 'product_type' AS column_name, 'STRING' AS data_type, CAST(n5 AS BIGINT) AS null_count, 100.0 * (r - n5) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 + n4 + n5 + n6 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_products
  UNION ALL SELECT 'products' AS table_name, 'package_size' AS column_name, 'STRING' AS data_type, CAST(n6 AS BIGINT) AS null_count, 100.0 * (r - n6) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 + n4 + n5 + n6 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_products
UNION ALL SELECT 'campaigns' AS table_name, 'campaign_id' AS column_name, 'BIGINT' AS data_type, CAST(n0 AS BIGINT) AS null_count, 100.0 * (r - n0) / r AS completeness_pct, CAST(n0 + n1 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_campaigns
  UNION ALL SELECT 'campaigns' AS table_name, 'household_id' AS column_name, 'BIGINT' AS data_type, CAST(n1 AS BIGINT) AS null_count, 100.0 * (r - n1) / r AS completeness_pct, CAST(n0 + n1 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_campaigns
UNION ALL SELECT 'campaign_descriptions' AS table_name, 'campaign_id' AS column_name, 'BIGINT' AS data_type, CAST(n0 AS BIGINT) AS null_count, 100.0 * (r - n0) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_campaign_descriptions
  UNION ALL SELECT 'campaign_descriptions' AS table_name, 'campaign_type' AS column_name, 'STRING' AS data_type, CAST(n1 AS BIGINT) AS null_count, 100.0 * (r - n1) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_campaign_descriptions
  UNION ALL SELECT 'campaign_descriptions' AS table_name, 'start_date' AS column_name, 'DATE' AS data_type, CAST(n2 AS BIGINT) AS null_count, 100.0 * (r - n2) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_campaign_descriptions
  UNION ALL SELECT 'campaign_descriptions' AS table_name, 'end_date' AS column_name, 'DATE' AS data_type, CAST(n3 AS BIGINT) AS null_count, 100.0 * (r - n3) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_campaign_descriptions
UNION ALL SELECT 'coupons' AS table_name, 'coupon_upc' AS column_name, 'BIGINT' AS data_type, CAST(n0 AS BIGINT) AS null_count, 100.0 * (r - n0) / r AS completeness_pct, CAST(n0 + n1 + n2 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_coupons
  UNION ALL SELECT 'coupons' AS table_name, 'product_id' AS column_name, 'BIGINT' AS data_type, CAST(n1 AS BIGINT) AS null_count, 100.0 * (r - n1) / r AS completeness_pct, CAST(n0 + n1 + n2 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_coupons
  UNION ALL SELECT 'coupons' AS table_name, 'campaign_id' AS column_name, 'BIGINT' AS data_type, CAST(n2 AS BIGINT) AS null_count, 100.0 * (r - n2) / r AS completeness_pct, CAST(n0 + n1 + n2 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_coupons
UNION ALL SELECT 'coupon_redemptions' AS table_name, 'household_id' AS column_name, 'BIGINT' AS data_type, CAST(n0 AS BIGINT) AS null_count, 100.0 * (r - n0) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_coupon_redemptions
  UNION ALL SELECT 'coupon_redemptions' AS table_name, 'coupon_upc' AS column_name, 'BIGINT' AS data_type, CAST(n1 AS BIGINT) AS null_count, 100.0 * (r - n1) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_coupon_redemptions
  UNION ALL SELECT 'coupon_redemptions' AS table_name, 'campaign_id' AS column_name, 'BIGINT' AS data_type, CAST(n2 AS BIGINT) AS null_count, 100.0 * (r - n2) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_coupon_redemptions
  UNION ALL SELECT 'coupon_redemptions' AS table_name, 'redemption_date' AS column_name, 'DATE' AS data_type, CAST(n3 AS BIGINT) AS null_count, 100.0 * (r - n3) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_coupon_redemptions
UNION ALL SELECT 'promotions' AS table_name, 'product_id' AS column_name, 'BIGINT' AS data_type, CAST(n0 AS BIGINT) AS null_count, 100.0 * (r - n0) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 + n4 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_promotions
  UNION ALL SELECT 'promotions' AS table_name, 'store_id' AS column_name, 'BIGINT' AS data_type, CAST(n1 AS BIGINT) AS null_count, 100.0 * (r - n1) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 + n4 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_promotions
  UNION ALL SELECT 'promotions' AS table_name, 'display_location' AS column_name, 'STRING' AS data_type, CAST(n2 AS BIGINT) AS null_count, 100.0 * (r - n2) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 + n4 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_promotions
  UNION ALL SELECT 'promotions' AS table_name, 'mailer_location' AS column_name, 'STRING' AS data_type, CAST(n3 AS BIGINT) AS null_count, 100.0 * (r - n3) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 + n4 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_promotions
  UNION ALL SELECT 'promotions' AS table_name, 'week' AS column_name, 'BIGINT' AS data_type, CAST(n4 AS BIGINT) AS null_count, 100.0 * (r - n4) / r AS completeness_pct, CAST(n0 + n1 + n2 + n3 + n4 AS BIGINT) AS table_null_cells, CAST(k AS BIGINT) AS complete_rows FROM s_promotions
