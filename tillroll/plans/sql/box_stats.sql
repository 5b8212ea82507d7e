WITH e AS (SELECT max(transaction_timestamp) AS t FROM transaction_lines),
hh AS (SELECT household_id, max(transaction_timestamp) AS lp FROM transaction_lines GROUP BY household_id),
ord AS (
  SELECT household_id, CAST(floor(epoch(e.t - lp) / 86400) >= 21 AS INTEGER) AS churn,
         row_number() OVER (ORDER BY md5('42:' || CAST(household_id AS VARCHAR)), household_id) AS pos,
         count(*) OVER () AS n
  FROM hh, e
),
train AS (SELECT household_id, churn FROM ord WHERE pos <= (7 * n) // 10),
b AS (
  SELECT household_id, basket_id, sum(round(sales_value * 100)::BIGINT) AS c, count(*) AS k
  FROM transaction_lines GROUP BY household_id, basket_id
),
f AS (
  SELECT household_id, sum(c) / 100.0 AS ts, sum(k) AS tf, sum(c) / count(*) / 100.0 AS ab FROM b GROUP BY household_id
),
lf AS (
  SELECT t.household_id, t.churn,
         CASE WHEN ts > -1 THEN ln(1 + ts) END AS log_total_spend,
         CASE WHEN tf > -1 THEN ln(1 + tf) END AS log_transaction_frequency,
         CASE WHEN ab > -1 THEN ln(1 + ab) END AS log_average_basket_size
  FROM train t JOIN f USING (household_id)
),
long AS (
  SELECT 'log_total_spend' AS feature, churn, log_total_spend AS value FROM lf
  UNION ALL SELECT 'log_transaction_frequency', churn, log_transaction_frequency FROM lf
  UNION ALL SELECT 'log_average_basket_size', churn, log_average_basket_size FROM lf
),
v AS (SELECT * FROM long WHERE value IS NOT NULL),
q AS (
  SELECT feature, churn, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM v GROUP BY ALL
)
SELECT q.feature, CAST(q.churn AS INTEGER) AS churn, CAST(n AS BIGINT) AS n, q1, median, q3, q3 - q1 AS iqr,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       CAST(count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers
FROM q JOIN v USING (feature, churn) GROUP BY q.feature, q.churn, n, q1, median, q3
