WITH e AS (SELECT max(transaction_timestamp) AS t FROM transaction_lines),
hh AS (SELECT household_id, max(transaction_timestamp) AS lp FROM transaction_lines GROUP BY household_id),
ord AS (
  SELECT household_id, CAST(floor(epoch(e.t - lp) / 86400) >= 21 AS INTEGER) AS churn,
         row_number() OVER (ORDER BY md5('42:' || CAST(household_id AS VARCHAR)), household_id) AS pos,
         count(*) OVER () AS n
  FROM hh, e
),
train AS (SELECT household_id, churn FROM ord WHERE pos <= (7 * n) // 10),
r AS (
  SELECT campaign_id, count(*) AS target_rows, count(t.churn) AS labelled_rows, avg(t.churn) AS churn_rate
  FROM campaigns c LEFT JOIN train t USING (household_id) GROUP BY campaign_id
)
SELECT campaign_id, CAST(target_rows AS BIGINT) AS target_rows, CAST(labelled_rows AS BIGINT) AS labelled_rows, churn_rate,
       CAST(row_number() OVER (ORDER BY churn_rate DESC NULLS LAST, campaign_id) AS INTEGER) AS rate_rank
FROM r
