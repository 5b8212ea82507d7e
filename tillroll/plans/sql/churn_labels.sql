WITH last AS (
  SELECT household_id, max(transaction_timestamp) AS last_purchase
  FROM transaction_lines GROUP BY household_id
), e AS (SELECT max(transaction_timestamp) AS t FROM transaction_lines)
SELECT household_id, last_purchase,
       CAST(floor(epoch(e.t - last_purchase) / 86400) AS BIGINT) AS days_since_last_purchase,
       CAST(floor(epoch(e.t - last_purchase) / 86400) >= 21 AS INTEGER) AS churn
FROM last, e
