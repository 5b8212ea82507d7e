WITH trips AS (
  SELECT DISTINCT household_id, basket_id, CAST(transaction_timestamp AS DATE) AS d, CAST(hour(transaction_timestamp) AS INTEGER) AS hour,
         CAST(isodow(transaction_timestamp) AS INTEGER) AS weekday, week
  FROM transaction_lines
)
SELECT CAST((week - 1) // 4 + 1 AS BIGINT) AS period, CAST(count(*) AS BIGINT) AS trips FROM trips GROUP BY 1
