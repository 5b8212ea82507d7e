WITH s AS (
  SELECT product_id, sum(round(sales_value * 100)::BIGINT) AS c, count(*) AS k FROM transaction_lines GROUP BY product_id
), top AS (SELECT * FROM s ORDER BY c DESC, product_id LIMIT 10)
SELECT p.department, sum(c) / 100.0 AS sales, CAST(count(*) AS BIGINT) AS products, CAST(sum(k) AS BIGINT) AS lines
FROM top JOIN products p USING (product_id) WHERE p.department IS NOT NULL GROUP BY p.department
