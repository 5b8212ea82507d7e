WITH trips AS (
  SELECT DISTINCT household_id, basket_id, CAST(transaction_timestamp AS DATE) AS d, CAST(hour(transaction_timestamp) AS INTEGER) AS hour,
         CAST(isodow(transaction_timestamp) AS INTEGER) AS weekday, week
  FROM transaction_lines
),
c AS (SELECT weekday, count(*) AS k FROM trips GROUP BY ALL),
g AS (SELECT CAST(w AS INTEGER) AS weekday FROM range(1, 8) a(w)),
f AS (SELECT g.weekday, coalesce(k, 0) AS trips FROM g LEFT JOIN c USING (weekday))
SELECT weekday, ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][weekday] AS day_name,
       CAST(trips AS BIGINT) AS trips, 100.0 * trips / nullif(sum(trips) OVER (), 0) AS pct,
       row_number() OVER (ORDER BY trips DESC, weekday) = 1 AS is_peak,
       row_number() OVER (ORDER BY trips, weekday) = 1 AS is_low
FROM f
