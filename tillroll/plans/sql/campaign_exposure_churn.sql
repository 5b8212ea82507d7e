WITH e AS (SELECT max(transaction_timestamp) AS t FROM transaction_lines),
hh AS (SELECT household_id, max(transaction_timestamp) AS lp FROM transaction_lines GROUP BY household_id),
ord AS (
  SELECT household_id, CAST(floor(epoch(e.t - lp) / 86400) >= 21 AS INTEGER) AS churn,
         row_number() OVER (ORDER BY md5('42:' || CAST(household_id AS VARCHAR)), household_id) AS pos,
         count(*) OVER () AS n
  FROM hh, e
),
train AS (SELECT household_id, churn FROM ord WHERE pos <= (7 * n) // 10),
cc AS (SELECT household_id, count(*) AS k FROM campaigns GROUP BY household_id),
h AS (SELECT t.household_id, t.churn, coalesce(cc.k, 0) AS cnt FROM train t LEFT JOIN cc USING (household_id)),
g AS (
  SELECT CASE WHEN cnt > 0 THEN 'Exposed' ELSE 'Not Exposed' END AS grp, churn, cnt FROM h
  UNION ALL SELECT CASE WHEN churn = 0 THEN 'Retained' ELSE 'Churned' END, churn, cnt FROM h
),
s AS (
  SELECT grp, count(*) AS hh, avg(churn) AS churn_rate, avg(cnt) AS mean_count, stddev_samp(cnt) AS sd_count,
         min(cnt) AS min_count, quantile_cont(cnt, 0.25) AS p25_count, quantile_cont(cnt, 0.5) AS median_count,
         quantile_cont(cnt, 0.75) AS p75_count, max(cnt) AS max_count
  FROM g GROUP BY grp
)
SELECT names.grp, CAST(coalesce(hh, 0) AS BIGINT) AS households, churn_rate, mean_count, sd_count,
       CAST(min_count AS BIGINT) AS min_count, p25_count, median_count, p75_count, CAST(max_count AS BIGINT) AS max_count
FROM (VALUES ('Exposed'), ('Not Exposed'), ('Retained'), ('Churned')) names(grp) LEFT JOIN s USING (grp)
