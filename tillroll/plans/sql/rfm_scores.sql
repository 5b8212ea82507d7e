WITH h AS (
  SELECT household_id, max(transaction_timestamp) AS last, count(DISTINCT basket_id) AS trips,
         sum(round(sales_value * 100)::BIGINT) AS c
  FROM transaction_lines GROUP BY household_id
),
d AS (SELECT *, datesub('day', last, (SELECT max(last) FROM h)) AS days FROM h)
SELECT household_id, CAST(days AS BIGINT) AS days_since_last_purchase, trips, CAST(c / 100.0 AS DOUBLE) AS total_spend,
       CAST(1 + (5 * (rank() OVER (ORDER BY days DESC) - 1)) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY trips) - 1)) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY c) - 1)) // count(*) OVER () AS INTEGER) AS spend_score
FROM d
