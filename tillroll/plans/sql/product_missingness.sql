WITH cells AS (SELECT * FROM (VALUES (false), (true)) a(category_missing), (VALUES (false), (true)) b(type_missing)),
c AS (SELECT product_category IS NULL AS category_missing, product_type IS NULL AS type_missing, count(*) AS k FROM products GROUP BY ALL)
SELECT 'overlap' AS kind, CAST(NULL AS VARCHAR) AS department, cells.category_missing, cells.type_missing,
       CAST(coalesce(k, 0) AS BIGINT) AS products, CAST(NULL AS DOUBLE) AS package_null_rate, CAST(NULL AS DOUBLE) AS category_null_rate
FROM cells LEFT JOIN c USING (category_missing, type_missing)
UNION ALL
SELECT 'department', department, NULL, NULL, count(*), avg(CAST(package_size IS NULL AS DOUBLE)), avg(CAST(product_category IS NULL AS DOUBLE))
FROM products GROUP BY department
