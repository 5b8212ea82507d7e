WITH t AS (
  SELECT household_id, basket_id, CAST(transaction_timestamp AS DATE) AS d, hour(transaction_timestamp) AS hour,
         CAST(isodow(transaction_timestamp) AS INTEGER) AS weekday, week,
         sum(round(sales_value * 100)::BIGINT) / 100.0 AS v, sum(quantity) AS q, count(DISTINCT product_id) AS p
  FROM transaction_lines GROUP BY ALL
),
x AS (
  SELECT *, CASE WHEN hour BETWEEN 6 AND 11 THEN 'Morning' WHEN hour BETWEEN 12 AND 16 THEN 'Afternoon'
                 WHEN hour BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night/Early' END AS daypart FROM t
)
SELECT weekday, daypart, CAST(count(*) AS BIGINT) AS trips, avg(v) AS mean_value, quantile_cont(v, 0.5) AS median_value,
       avg(q) AS mean_items, quantile_cont(q, 0.5) AS median_items, avg(p) AS mean_products, quantile_cont(p, 0.5) AS median_products
FROM x GROUP BY weekday, daypart
UNION ALL
SELECT weekday, NULL, count(*), avg(v), NULL, avg(q), NULL, avg(p), NULL FROM x GROUP BY weekday
UNION ALL
SELECT NULL, daypart, count(*), avg(v), NULL, avg(q), NULL, avg(p), NULL FROM x GROUP BY daypart
