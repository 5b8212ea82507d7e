WITH h AS (SELECT DISTINCT household_id FROM transaction_lines),
o AS (SELECT household_id, row_number() OVER (ORDER BY md5('42:' || CAST(household_id AS VARCHAR)), household_id) AS pos, count(*) OVER () AS n FROM h),
train AS (SELECT household_id FROM o WHERE pos <= (7 * n) // 10),
l AS (
  SELECT round(t.sales_value * 100)::BIGINT AS c, p.department, p.brand
  FROM transaction_lines t JOIN train USING (household_id) LEFT JOIN products p USING (product_id)
),
d AS (SELECT department, sum(c) AS c FROM l WHERE department IS NOT NULL GROUP BY department),
b AS (SELECT brand, sum(c) AS c FROM l WHERE brand IS NOT NULL GROUP BY brand)
SELECT 'department' AS kind, department AS name, c / 100.0 AS spend, CAST(NULL AS DOUBLE) AS share_pct,
       CAST(row_number() OVER (ORDER BY c DESC, department) AS INTEGER) AS rank
FROM d QUALIFY rank <= 15
UNION ALL
SELECT 'brand', brand, c / 100.0, 100.0 * c / sum(c) OVER (), CAST(row_number() OVER (ORDER BY c DESC, brand) AS INTEGER) FROM b
