WITH trips AS (
  SELECT DISTINCT household_id, basket_id, CAST(transaction_timestamp AS DATE) AS d, CAST(hour(transaction_timestamp) AS INTEGER) AS hour,
         CAST(isodow(transaction_timestamp) AS INTEGER) AS weekday, week
  FROM transaction_lines
)
SELECT CAST(count(*) FILTER (WHERE weekday >= 6) AS BIGINT) AS weekend_trips, CAST(count(*) FILTER (WHERE weekday < 6) AS BIGINT) AS weekday_trips,
       count(*) FILTER (WHERE weekday >= 6) / 2.0 AS weekend_daily, count(*) FILTER (WHERE weekday < 6) / 5.0 AS weekday_daily,
       (count(*) FILTER (WHERE weekday >= 6) / 2.0) / nullif(count(*) FILTER (WHERE weekday < 6) / 5.0, 0) AS ratio
FROM trips
