WITH seg AS (
  SELECT household_id,
    CASE WHEN income IN ('Under 15K', '15-24K', '25-34K') THEN 'Low Income'
         WHEN income IN ('35-49K', '50-74K', '75-99K') THEN 'Middle Income'
         WHEN income IN ('100-124K', '125-149K', '150-174K', '175-199K', '200-249K', '250K+') THEN 'High Income'
         ELSE 'Unknown' END AS income_segment,
    CASE WHEN age IN ('19-24', '25-34') THEN '19-34' WHEN age IN ('35-44', '45-54') THEN '35-54'
         WHEN age IN ('55-64', '65+') THEN '55+' ELSE 'Unknown' END AS age_segment,
    CASE WHEN kids_count = '0' THEN 'No Kids' ELSE 'With Kids' END AS kids_segment
  FROM demographics
),
ml AS (
  SELECT t.household_id, t.product_id, t.quantity, round(t.sales_value * 100)::BIGINT AS c,
         p.department, p.brand, p.product_category, s.income_segment, s.age_segment, s.kids_segment
  FROM transaction_lines t JOIN seg s USING (household_id) LEFT JOIN products p USING (product_id)
  WHERE p.product_category IS NULL OR p.product_category NOT IN ('COUPON/MISC ITEMS', 'MISCELLANEOUS', 'COUPON', 'MISC ITEMS', 'PHARMACEUTICAL', 'RX CLAIMS')
),
long AS (
  SELECT 'income' AS dimension, income_segment AS segment, * FROM ml
  UNION ALL SELECT 'kids', kids_segment, * FROM ml
  UNION ALL SELECT 'age', age_segment, * FROM ml
),
pen AS (
  SELECT dimension, segment, product_category, sum(quantity) AS quantity, sum(c) AS c, count(DISTINCT household_id) AS households,
         100.0 * count(DISTINCT household_id) / (SELECT count(DISTINCT household_id) FROM long l2 WHERE l2.dimension = long.dimension AND l2.segment = long.segment) AS penetration
  FROM long WHERE product_category IS NOT NULL AND segment <> 'Unknown' GROUP BY dimension, segment, product_category
)
SELECT segment AS income_segment, product_category, CAST(rank AS INTEGER) AS rank, CAST(quantity AS BIGINT) AS quantity, c / 100.0 AS sales,
       CAST(households AS BIGINT) AS households, penetration
FROM (SELECT *, row_number() OVER (PARTITION BY segment ORDER BY penetration DESC, product_category) AS rank FROM pen WHERE dimension = 'income')
WHERE rank <= 5
