WITH e AS (SELECT max(transaction_timestamp) AS t FROM transaction_lines),
trips AS (SELECT household_id, basket_id, min(transaction_timestamp) AS started FROM transaction_lines GROUP BY ALL)
SELECT household_id,
       count(*) FILTER (started >= t - INTERVAL 28 DAYS) AS trips_4w,
       count(*) FILTER (started >= t - INTERVAL 56 DAYS) AS trips_8w,
       count(*) FILTER (started >= t - INTERVAL 84 DAYS) AS trips_12w
FROM trips, e GROUP BY household_id
