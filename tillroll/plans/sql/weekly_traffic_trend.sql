WITH trips AS (
  SELECT DISTINCT household_id, basket_id, CAST(transaction_timestamp AS DATE) AS d, CAST(hour(transaction_timestamp) AS INTEGER) AS hour,
         CAST(isodow(transaction_timestamp) AS INTEGER) AS weekday, week
  FROM transaction_lines
),
w AS (SELECT week, count(*) AS trips FROM trips GROUP BY week)
SELECT week, CAST(trips AS BIGINT) AS trips,
       regr_slope(trips, week) OVER () AS slope, regr_intercept(trips, week) OVER () AS intercept,
       avg(trips) OVER () AS mean_trips,
       (SELECT week FROM w ORDER BY trips DESC, week LIMIT 1) AS peak_week,
       (SELECT week FROM w ORDER BY trips, week LIMIT 1) AS low_week,
       stddev_samp(trips) OVER () / avg(trips) OVER () AS cv
FROM w
