WITH lines AS (SELECT household_id, CAST(date_trunc('month', transaction_timestamp) AS DATE) AS month, sales_value FROM transaction_lines),
firsts AS (SELECT household_id, min(month) AS cohort_month FROM lines GROUP BY household_id),
sizes AS (SELECT cohort_month, count(*) AS households FROM firsts GROUP BY cohort_month),
grid AS (
  SELECT cohort_month, households, unnest(range(0, CAST(date_diff('month', cohort_month, (SELECT max(month) FROM lines)) + 1 AS BIGINT))) AS months_since FROM sizes
),
found AS (
  SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, count(DISTINCT household_id) AS active, sum(sales_value) AS spend
  FROM lines JOIN firsts USING (household_id) GROUP BY ALL
)
SELECT cohort_month, CAST(months_since AS INTEGER) AS months_since, households, coalesce(active, 0) AS active_households,
       coalesce(active, 0) / households AS retention, coalesce(spend, 0) AS spend,
       sum(coalesce(spend, 0)) OVER (PARTITION BY cohort_month ORDER BY months_since) / households AS lifetime_value
FROM grid LEFT JOIN found USING (cohort_month, months_since)
