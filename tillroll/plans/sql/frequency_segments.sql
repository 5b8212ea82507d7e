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
c AS (SELECT segment, count(*) AS k FROM seg GROUP BY segment)
SELECT s.segment, CAST(s.o AS INTEGER) AS segment_order, CAST(coalesce(k, 0) AS BIGINT) AS households,
       100.0 * coalesce(k, 0) / nullif((SELECT count(*) FROM seg), 0) AS pct
FROM (VALUES ('Very Frequent', 1), ('Frequent', 2), ('Regular', 3), ('Occasional', 4), ('Infrequent', 5)) s(segment, o)
LEFT JOIN c USING (segment)
