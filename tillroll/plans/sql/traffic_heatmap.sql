WITH trips AS (
  SELECT DISTINCT household_id, basket_id, CAST(transaction_timestamp AS DATE) AS d, CAST(hour(transaction_timestamp) AS INTEGER) AS hour,
         CAST(isodow(transaction_timestamp) AS INTEGER) AS weekday, week
  FROM transaction_lines
),
c AS (SELECT weekday, hour, count(*) AS k FROM trips GROUP BY ALL),
g AS (SELECT CAST(w AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour FROM range(1, 8) a(w), range(0, 24) b(h))
SELECT g.weekday, g.hour, CAST(coalesce(k, 0) AS BIGINT) AS trips,
       CAST(row_number() OVER (ORDER BY coalesce(k, 0) DESC, g.weekday, g.hour) AS INTEGER) AS busy_rank
FROM g LEFT JOIN c USING (weekday, hour)
