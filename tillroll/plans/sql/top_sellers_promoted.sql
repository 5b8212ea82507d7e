WITH top AS (
  SELECT product_id FROM transaction_lines GROUP BY product_id
  ORDER BY sum(round(sales_value * 100)::BIGINT) DESC, product_id LIMIT 100
)
SELECT CAST(count(*) AS BIGINT) AS top_products,
       CAST(count(*) FILTER (WHERE product_id IN (SELECT product_id FROM promotions)) AS BIGINT) AS promoted,
       100.0 * count(*) FILTER (WHERE product_id IN (SELECT product_id FROM promotions)) / 100 AS pct
FROM top
