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
s AS (
  SELECT feature, churn, count(*) AS n, stddev_samp(value) AS sd, min(value) AS lo, max(value) AS hi
  FROM v GROUP BY ALL HAVING count(*) >= 2 AND stddev_samp(value) > 0
),
g AS (
  SELECT feature, churn, n, sd * pow(n, -0.2) AS h, lo, hi, p.point
  FROM s, range(1, 201) p(point)
),
gx AS (
  SELECT *, (lo - 3 * h) + (point - 1) * ((hi + 3 * h) - (lo - 3 * h)) / 199.0 AS x FROM g
)
SELECT gx.feature, CAST(gx.churn AS INTEGER) AS churn, CAST(point AS INTEGER) AS point, x,
       sum(exp(-0.5 * ((x - value) / h) * ((x - value) / h)) / sqrt(2 * pi())) / (n * h) AS density, h AS bandwidth
FROM gx JOIN v ON v.feature = gx.feature AND v.churn = gx.churn
GROUP BY gx.feature, gx.churn, point, x, n, h
