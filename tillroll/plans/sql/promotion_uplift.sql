WITH pairs AS (SELECT DISTINCT product_id, store_id FROM transaction_lines),
weekly AS (SELECT product_id, store_id, week, sum(sales_value) AS sales FROM transaction_lines GROUP BY ALL),
promoted AS (SELECT DISTINCT product_id, store_id, week FROM promotions WHERE display_location <> '0' OR mailer_location <> '0'),
grid AS (
  SELECT pairs.*, w.week, coalesce(sales, 0) AS sales, p.week IS NOT NULL AS promoted
  FROM pairs CROSS JOIN range(1, 53) AS w(week)
  LEFT JOIN weekly s ON s.product_id = pairs.product_id AND s.store_id = pairs.store_id AND s.week = w.week
  LEFT JOIN promoted p ON p.product_id = pairs.product_id AND p.store_id = pairs.store_id AND p.week = w.week
),
baselines AS (SELECT product_id, store_id, avg(sales) AS baseline FROM grid WHERE NOT promoted GROUP BY ALL),
codes AS (
  SELECT DISTINCT product_id, store_id, week, 'display' AS channel, display_location AS code FROM promotions WHERE display_location <> '0'
  UNION ALL
  SELECT DISTINCT product_id, store_id, week, 'mailer', mailer_location FROM promotions WHERE mailer_location <> '0'
)
SELECT channel, code, count(*) AS cells, avg(sales) AS actual_sales, avg(baseline) AS expected_sales,
       CASE WHEN abs(avg(baseline)) > 1e-9 THEN avg(sales) / avg(baseline) - 1 END AS uplift
FROM codes JOIN grid USING (product_id, store_id, week) JOIN baselines USING (product_id, store_id)
GROUP BY channel, code
