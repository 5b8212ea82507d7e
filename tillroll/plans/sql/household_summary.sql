WITH h AS (
  SELECT household_id, count(DISTINCT basket_id) AS trips, sum(round(sales_value * 100)::BIGINT) AS c
  FROM transaction_lines GROUP BY household_id
)
SELECT CAST(count(*) AS BIGINT) AS households, avg(trips) AS mean_trips, quantile_cont(trips, 0.5) AS median_trips,
       CAST(max(trips) AS BIGINT) AS max_trips, sum(c) / count(*) / 100.0 AS mean_spend,
       quantile_cont(c, 0.5) / 100.0 AS median_spend, max(c) / 100.0 AS max_spend
FROM h
