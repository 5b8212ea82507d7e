SELECT product_id, manufacturer_id, department, brand,
       coalesce(product_category, department, 'Unknown') AS product_category,
       coalesce(product_type, department, 'Unknown') AS product_type
FROM products
