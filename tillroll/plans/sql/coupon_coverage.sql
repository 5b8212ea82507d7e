WITH pc AS (SELECT coupon_upc, count(DISTINCT product_id) AS p FROM coupons GROUP BY coupon_upc)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM coupons) AS rows,
       CAST(count(*) AS BIGINT) AS coupons,
       (SELECT CAST(count(DISTINCT product_id) AS BIGINT) FROM coupons) AS products,
       (SELECT CAST(count(DISTINCT campaign_id) AS BIGINT) FROM coupons) AS campaigns,
       avg(p) AS mean_products, CAST(max(p) AS BIGINT) AS max_products,
       CAST(count(*) FILTER (WHERE p = 1) AS BIGINT) AS single_product,
       CAST(count(*) FILTER (WHERE p > 1) AS BIGINT) AS multi_product,
       100.0 * count(*) FILTER (WHERE p = 1) / count(*) AS single_pct,
       100.0 * count(*) FILTER (WHERE p > 1) / count(*) AS multi_pct
FROM pc
