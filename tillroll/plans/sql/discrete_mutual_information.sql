WITH e AS (SELECT max(transaction_timestamp) AS t FROM transaction_lines),
hh AS (SELECT household_id, max(transaction_timestamp) AS lp FROM transaction_lines GROUP BY household_id),
ord AS (
  SELECT household_id, CAST(floor(epoch(e.t - lp) / 86400) >= 21 AS INTEGER) AS churn,
         row_number() OVER (ORDER BY md5('42:' || CAST(household_id AS VARCHAR)), household_id) AS pos,
         count(*) OVER () AS n
  FROM hh, e
),
train AS (SELECT household_id, churn FROM ord WHERE pos <= (7 * n) // 10),
ct AS (SELECT household_id, count(DISTINCT campaign_id) AS n FROM campaigns GROUP BY ALL),
d AS (
  SELECT t.churn, age, household_size, kids_count, household_comp,
         CASE WHEN income IN ('100-124K', '125-149K', '150-174K', '175-199K', '200-249K', '250K+') THEN '100K+' ELSE income END AS income,
         CAST(CAST(coalesce(ct.n, 0) > 0 AS INTEGER) AS VARCHAR) AS was_targeted
  FROM train t JOIN demographics USING (household_id) LEFT JOIN ct USING (household_id)
),
long AS (
  SELECT 'age' AS attribute, age AS level, churn FROM d
  UNION ALL SELECT 'income', income, churn FROM d
  UNION ALL SELECT 'household_size', household_size, churn FROM d
  UNION ALL SELECT 'kids_count', kids_count, churn FROM d
  UNION ALL SELECT 'household_comp', household_comp, churn FROM d
  UNION ALL SELECT 'was_targeted', was_targeted, churn FROM d
),
cells AS (SELECT attribute, level, churn, count(*) AS k FROM long GROUP BY ALL),
p AS (
  SELECT attribute, k / sum(k) OVER (PARTITION BY attribute) AS pxy,
         sum(k) OVER (PARTITION BY attribute, level) / sum(k) OVER (PARTITION BY attribute) AS px,
         sum(k) OVER (PARTITION BY attribute, churn) / sum(k) OVER (PARTITION BY attribute) AS py
  FROM cells
),
mi AS (SELECT attribute, greatest(sum(pxy * ln(pxy / (px * py))), 0.0) AS mutual_information FROM p GROUP BY attribute)
SELECT attribute, mutual_information,
       CAST(row_number() OVER (ORDER BY mutual_information DESC, attribute) AS INTEGER) AS mi_rank
FROM mi
