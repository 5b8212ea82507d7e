WITH span AS (SELECT min(transaction_timestamp)::DATE AS a, max(transaction_timestamp)::DATE AS b FROM transaction_lines),
sold AS (
  SELECT product_category, date_trunc('month', transaction_timestamp)::DATE AS month, sum(round(sales_value * 100)::BIGINT) / 100.0 AS s
  FROM transaction_lines JOIN products USING (product_id)
  WHERE product_category NOT IN ('COUPON/MISC ITEMS', 'MISC ITEMS', 'COUPON', 'MISCELLANEOUS', 'PHARMACEUTICAL', 'RX CLAIMS')
  GROUP BY ALL
),
months AS (SELECT unnest(generate_series(date_trunc('month', a), date_trunc('month', b), INTERVAL 1 MONTH))::DATE AS month FROM span),
grid AS (
  SELECT product_category, month, total, least(b, last_day(month)) - greatest(a, month) + 1 AS days, b - a + 1 AS all_days
  FROM (SELECT product_category, sum(s) AS total FROM sold GROUP BY product_category), months, span
)
SELECT product_category, month, coalesce(s, 0) AS sales, coalesce(s, 0) / days AS daily_sales,
       CASE WHEN total > 0 THEN 100 * (coalesce(s, 0) / days) / (total / all_days) END AS seasonal_index
FROM grid LEFT JOIN sold USING (product_category, month)
