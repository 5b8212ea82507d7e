WITH b AS (
  SELECT basket_id, sum(round(sales_value * 100)::BIGINT) AS c, sum(quantity) AS q, count(DISTINCT product_id) AS p
  FROM transaction_lines GROUP BY basket_id
)
SELECT CAST(count(*) AS BIGINT) AS baskets, sum(c) / count(*) / 100.0 AS mean_value, quantile_cont(c / 100.0, 0.5) AS median_value,
       max(c) / 100.0 AS max_value, avg(q) AS mean_quantity, quantile_cont(q, 0.5) AS median_quantity, CAST(max(q) AS BIGINT) AS max_quantity,
       avg(p) AS mean_products, quantile_cont(p, 0.5) AS median_products, CAST(max(p) AS BIGINT) AS max_products
FROM b
