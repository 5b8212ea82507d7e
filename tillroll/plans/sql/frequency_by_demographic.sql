WITH st AS (
  SELECT household_id, basket_id, CAST(transaction_timestamp AS DATE) AS trip_date,
         sum(round(sales_value * 100)::BIGINT) / 100.0 AS trip_value, sum(quantity) AS total_items, count(DISTINCT product_id) AS unique_products
  FROM transaction_lines GROUP BY ALL
),
gaps AS (
  SELECT household_id, basket_id, trip_date,
         CAST(trip_date - lag(trip_date) OVER (PARTITION BY household_id ORDER BY trip_date, basket_id) AS INTEGER) AS days_since_last_trip
  FROM st QUALIFY days_since_last_trip IS NOT NULL
),
freq AS (
  SELECT household_id, count(*) + 1 AS trips, count(*) AS gaps, avg(days_since_last_trip) AS mean_gap,
         quantile_cont(days_since_last_trip, 0.5) AS median_gap, stddev_samp(days_since_last_trip) AS sd_gap
  FROM gaps GROUP BY household_id
),
seg AS (
  SELECT *, CASE WHEN mean_gap <= 3 THEN 'Very Frequent' WHEN mean_gap <= 7 THEN 'Frequent' WHEN mean_gap <= 14 THEN 'Regular'
                 WHEN mean_gap <= 30 THEN 'Occasional' ELSE 'Infrequent' END AS segment FROM freq
),
j AS (SELECT s.mean_gap, d.income, d.household_size FROM seg s JOIN demographics d USING (household_id)),
g AS (
  SELECT 'income' AS attribute, income AS value, count(*) AS households, avg(mean_gap) AS m FROM j WHERE income IS NOT NULL GROUP BY income
  UNION ALL SELECT 'household_size', household_size, count(*), avg(mean_gap) FROM j WHERE household_size IS NOT NULL GROUP BY household_size
)
SELECT attribute, value, CAST(households AS BIGINT) AS households, m AS mean_of_mean_gaps,
       CAST(row_number() OVER (PARTITION BY attribute ORDER BY m, value) AS INTEGER) AS value_rank
FROM g
