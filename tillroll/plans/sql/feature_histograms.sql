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
r AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM v GROUP BY feature),
binned AS (
  SELECT v.feature, v.churn,
         CASE WHEN hi = lo THEN 1
              ELSE least(CAST(floor((value - lo) / ((hi - lo) / 30)) AS BIGINT) + 1, 30) END AS bin
  FROM v JOIN r USING (feature)
),
cnt AS (SELECT feature, churn, bin, count(*) AS k FROM binned GROUP BY ALL),
cn AS (SELECT feature, churn, count(*) AS n FROM v GROUP BY ALL),
grid AS (SELECT feature, lo, hi, churn, bin FROM r, (VALUES (0), (1)) c(churn), range(1, 31) b(bin))
SELECT g.feature, CAST(g.churn AS INTEGER) AS churn, CAST(g.bin AS INTEGER) AS bin,
       lo + (g.bin - 1) * (hi - lo) / 30 AS lower,
       CASE WHEN g.bin = 30 THEN hi ELSE lo + g.bin * (hi - lo) / 30 END AS upper,
       CAST(coalesce(k, 0) AS BIGINT) AS households,
       CASE WHEN hi > lo THEN coalesce(k, 0) / nullif(cn.n * ((hi - lo) / 30), 0) END AS density
FROM grid g LEFT JOIN cnt USING (feature, churn, bin) LEFT JOIN cn USING (feature, churn)
