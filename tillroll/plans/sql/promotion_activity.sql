WITH w AS (SELECT week AS v, count(*) AS k FROM promotions GROUP BY week),
s AS (SELECT store_id AS v, count(*) AS k FROM promotions GROUP BY store_id)
SELECT 'week' AS dimension, CAST(count(*) AS BIGINT) AS groups, avg(k) AS mean_rows,
       (SELECT v FROM w ORDER BY k DESC, v LIMIT 1) AS busiest, CAST(max(k) AS BIGINT) AS busiest_rows,
       (SELECT v FROM w ORDER BY k, v LIMIT 1) AS quietest, CAST(min(k) AS BIGINT) AS quietest_rows
FROM w
UNION ALL
SELECT 'store', count(*), avg(k), (SELECT v FROM s ORDER BY k DESC, v LIMIT 1), max(k), (SELECT v FROM s ORDER BY k, v LIMIT 1), min(k)
FROM s
