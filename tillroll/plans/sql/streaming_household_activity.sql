WITH h AS (
  SELECT household_id, max(transaction_timestamp) AS last_purchase, sum(round(sales_value * 100)::BIGINT) / 100.0 AS total_spend,
         count(*) AS lines, count(DISTINCT basket_id) AS baskets
  FROM transaction_lines GROUP BY household_id
), e AS (SELECT max(last_purchase) AS t FROM h)
SELECT household_id, last_purchase, total_spend, CAST(lines AS BIGINT) AS lines, CAST(baskets AS BIGINT) AS baskets,
       CAST(floor(epoch(e.t - last_purchase) / 86400) AS BIGINT) AS days_since_last_purchase,
       CAST(floor(epoch(e.t - last_purchase) / 86400) >= 21 AS INTEGER) AS churn
FROM h, e
