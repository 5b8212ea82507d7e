WITH e AS (SELECT max(transaction_timestamp) AS t FROM transaction_lines),
hh AS (SELECT household_id, max(transaction_timestamp) AS lp FROM transaction_lines GROUP BY household_id),
ord AS (
  SELECT household_id, CAST(floor(epoch(e.t - lp) / 86400) >= 21 AS INTEGER) AS churn,
         row_number() OVER (ORDER BY md5('42:' || CAST(household_id AS VARCHAR)), household_id) AS pos,
         count(*) OVER () AS n
  FROM hh, e
),
train AS (SELECT household_id, churn FROM ord WHERE pos <= (7 * n) // 10),
d AS (
  SELECT t.churn, age, household_size, kids_count, household_comp,
         CASE WHEN income IN ('100-124K', '125-149K', '150-174K', '175-199K', '200-249K', '250K+') THEN '100K+' ELSE income END AS income
  FROM train t JOIN demographics USING (household_id)
),
levels AS (
  SELECT * FROM (VALUES
    ('age', '19-24', 1), ('age', '25-34', 2), ('age', '35-44', 3), ('age', '45-54', 4), ('age', '55-64', 5), ('age', '65+', 6),
    ('income', 'Under 15K', 1), ('income', '15-24K', 2), ('income', '25-34K', 3), ('income', '35-49K', 4),
    ('income', '50-74K', 5), ('income', '75-99K', 6), ('income', '100K+', 7),
    ('household_size', '1', 1), ('household_size', '2', 2), ('household_size', '3', 3), ('household_size', '4', 4), ('household_size', '5+', 5),
    ('kids_count', '0', 1), ('kids_count', '1', 2), ('kids_count', '2', 3), ('kids_count', '3+', 4)
  ) v(attribute, level, level_order)
  UNION ALL
  SELECT 'household_comp', household_comp, CAST(row_number() OVER (ORDER BY household_comp) AS INTEGER)
  FROM (SELECT DISTINCT household_comp FROM d WHERE household_comp IS NOT NULL)
),
long AS (
  SELECT 'age' AS attribute, age AS level, churn FROM d
  UNION ALL SELECT 'income', income, churn FROM d
  UNION ALL SELECT 'household_size', household_size, churn FROM d
  UNION ALL SELECT 'kids_count', kids_count, churn FROM d
  UNION ALL SELECT 'household_comp', household_comp, churn FROM d
),
c AS (SELECT attribute, level, count(*) FILTER (WHERE churn = 0) AS r, count(*) FILTER (WHERE churn = 1) AS ch FROM long GROUP BY ALL)
SELECT attribute, level, CAST(level_order AS INTEGER) AS level_order, CAST(coalesce(r, 0) AS BIGINT) AS retained,
       CAST(coalesce(ch, 0) AS BIGINT) AS churned,
       coalesce(ch, 0) / nullif(coalesce(r, 0) + coalesce(ch, 0), 0)::DOUBLE AS churn_rate
FROM levels LEFT JOIN c USING (attribute, level)
