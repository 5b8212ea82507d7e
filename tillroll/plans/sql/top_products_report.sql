WITH s AS (
  SELECT product_id, sum(round(sales_value * 100)::BIGINT) AS c, count(*) AS k FROM transaction_lines GROUP BY product_id
), top AS (
  SELECT *, row_number() OVER (ORDER BY c DESC, product_id) AS r FROM s QUALIFY r <= 10
)
SELECT CAST(r AS INTEGER) AS sales_rank, top.product_id, c / 100.0 AS total_sales, CAST(k AS BIGINT) AS lines, c / k / 100.0 AS mean_sales,
       p.department, p.brand, p.product_category, p.product_type
FROM top LEFT JOIN products p USING (product_id)
