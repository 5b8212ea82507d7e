WITH v AS (
  SELECT 'demographics' AS table_name, 'age' AS column_name, age AS value FROM demographics
  UNION ALL SELECT 'demographics', 'income', income FROM demographics
  UNION ALL SELECT 'demographics', 'home_ownership', home_ownership FROM demographics
  UNION ALL SELECT 'demographics', 'marital_status', marital_status FROM demographics
  UNION ALL SELECT 'demographics', 'household_size', household_size FROM demographics
  UNION ALL SELECT 'demographics', 'household_comp', household_comp FROM demographics
  UNION ALL SELECT 'demographics', 'kids_count', kids_count FROM demographics
  UNION ALL SELECT 'products', 'department', department FROM products
  UNION ALL SELECT 'products', 'brand', brand FROM products
  UNION ALL SELECT 'campaign_descriptions', 'campaign_type', campaign_type FROM campaign_descriptions
  UNION ALL SELECT 'promotions', 'display_location', display_location FROM promotions
  UNION ALL SELECT 'promotions', 'mailer_location', mailer_location FROM promotions
),
c AS (SELECT table_name, column_name, value, count(*) AS rows FROM v GROUP BY ALL)
SELECT table_name, column_name, value, CAST(rows AS BIGINT) AS rows,
       100.0 * rows / sum(rows) OVER (PARTITION BY table_name, column_name) AS pct_of_rows,
       CASE WHEN value IS NOT NULL THEN 100.0 * rows / sum(rows) FILTER (WHERE value IS NOT NULL) OVER (PARTITION BY table_name, column_name) END AS pct_of_non_null
FROM c
