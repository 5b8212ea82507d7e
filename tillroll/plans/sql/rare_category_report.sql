WITH c AS (SELECT product_category, count(*) AS products FROM products WHERE product_category IS NOT NULL GROUP BY ALL)
SELECT product_category, CAST(products AS BIGINT) AS products, 100.0 * products / (SELECT count(*) FROM products) AS share_pct,
       products < 100 AS is_rare, CAST(row_number() OVER (ORDER BY products DESC, product_category) AS INTEGER) AS size_rank,
       CAST(count(*) FILTER (WHERE products < 100) OVER () AS BIGINT) AS rare_categories,
       100.0 * count(*) FILTER (WHERE products < 100) OVER () / count(*) OVER () AS rare_pct
FROM c
