SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT product_id) AS BIGINT) AS products, CAST(count(DISTINCT store_id) AS BIGINT) AS stores,
       CAST(count(DISTINCT week) AS BIGINT) AS weeks, min(week) AS first_week, max(week) AS last_week
FROM promotions
