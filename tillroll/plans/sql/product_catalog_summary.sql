SELECT CAST(count(*) AS BIGINT) AS products, CAST(count(DISTINCT manufacturer_id) AS BIGINT) AS manufacturers,
       CAST(count(DISTINCT department) AS BIGINT) AS departments, CAST(count(DISTINCT product_category) AS BIGINT) AS categories,
       100.0 * count(package_size) / count(*) AS package_size_pct
FROM products
