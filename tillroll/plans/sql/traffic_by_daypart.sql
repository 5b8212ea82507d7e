WITH trips AS (
  SELECT DISTINCT household_id, basket_id, CAST(transaction_timestamp AS DATE) AS d, CAST(hour(transaction_timestamp) AS INTEGER) AS hour,
         CAST(isodow(transaction_timestamp) AS INTEGER) AS weekday, week
  FROM transaction_lines
),
c AS (
  SELECT CASE WHEN hour BETWEEN 6 AND 11 THEN 'Morning' WHEN hour BETWEEN 12 AND 16 THEN 'Afternoon'
              WHEN hour BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night/Early' END AS daypart, count(*) AS k
  FROM trips GROUP BY 1
)
SELECT p.daypart, CAST(coalesce(k, 0) AS BIGINT) AS trips, 100.0 * coalesce(k, 0) / nullif(sum(coalesce(k, 0)) OVER (), 0) AS pct
FROM (VALUES ('Morning'), ('Afternoon'), ('Evening'), ('Night/Early')) p(daypart) LEFT JOIN c USING (daypart)
