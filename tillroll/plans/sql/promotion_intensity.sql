WITH p AS (SELECT product_id, count(*) AS k FROM promotions GROUP BY product_id)
SELECT CAST(count(*) AS BIGINT) AS products, avg(k) AS mean_rows, CAST(max(k) AS BIGINT) AS max_rows,
       CAST(count(*) FILTER (WHERE k = 1) AS BIGINT) AS exactly_one, CAST(count(*) FILTER (WHERE k >= 10) AS BIGINT) AS ten_plus
FROM p
