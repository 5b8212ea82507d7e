WITH e AS (SELECT max(transaction_timestamp) AS t FROM transaction_lines),
h AS (SELECT household_id, max(transaction_timestamp) AS lp FROM transaction_lines GROUP BY household_id),
o AS (
  SELECT household_id, CAST(floor(epoch(e.t - lp) / 86400) >= 21 AS INTEGER) AS churn,
         row_number() OVER (ORDER BY md5('42:' || CAST(household_id AS VARCHAR)), household_id) AS pos,
         count(*) OVER () AS n
  FROM h, e
),
s AS (
  SELECT churn, CASE WHEN pos <= (7 * n) // 10 THEN 'train'
            WHEN pos <= (7 * n) // 10 + (n - (7 * n) // 10) // 2 THEN 'valid' ELSE 'test' END AS split
  FROM o
),
tagged AS (SELECT split, churn FROM s UNION ALL SELECT 'all' AS split, churn FROM s),
grid AS (SELECT * FROM (VALUES ('all'), ('train'), ('valid'), ('test')) a(split), (VALUES (0), (1)) b(churn)),
c AS (SELECT split, churn, count(*) AS k FROM tagged GROUP BY split, churn)
SELECT g.split, g.churn, CAST(coalesce(k, 0) AS BIGINT) AS households,
       100.0 * coalesce(k, 0) / nullif(sum(coalesce(k, 0)) OVER (PARTITION BY g.split), 0) AS pct
FROM grid g LEFT JOIN c USING (split, churn)
