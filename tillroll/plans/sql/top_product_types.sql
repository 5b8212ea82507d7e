WITH g AS (
  SELECT p.product_type, p.product_category, p.department, sum(round(t.sales_value * 100)::BIGINT) AS c,
         count(DISTINCT t.product_id) AS products, count(DISTINCT t.household_id) AS households
  FROM transaction_lines t JOIN products p USING (product_id)
  WHERE p.product_type IS NOT NULL AND p.product_category IS NOT NULL AND p.department IS NOT NULL
  GROUP BY ALL
)
SELECT product_type, product_category, department, c / 100.0 AS sales, CAST(products AS BIGINT) AS products,
       CAST(households AS BIGINT) AS households,
       CAST(row_number() OVER (ORDER BY c DESC, product_type, product_category, department) AS INTEGER) AS sales_rank
FROM g QUALIFY sales_rank <= 15
