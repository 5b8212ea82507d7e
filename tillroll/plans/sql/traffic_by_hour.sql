WITH trips AS (
  SELECT DISTINCT household_id, basket_id, CAST(transaction_timestamp AS DATE) AS d, CAST(hour(transaction_timestamp) AS INTEGER) AS hour,
         CAST(isodow(transaction_timestamp) AS INTEGER) AS weekday, week
  FROM transaction_lines
),
c AS (SELECT hour, count(*) AS trips FROM trips GROUP BY hour)
SELECT hour, CAST(trips AS BIGINT) AS trips, CAST(row_number() OVER (ORDER BY trips DESC, hour) AS INTEGER) AS hour_rank,
       row_number() OVER (ORDER BY trips DESC, hour) <= 3 AS top3
FROM c
