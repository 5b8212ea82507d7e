WITH weekly AS (
  SELECT product_id, week, sum(quantity) AS units, CAST(sum(CAST(sales_value AS DECIMAL(18, 2))) AS DOUBLE) AS sales
  FROM transaction_lines GROUP BY ALL
),
priced AS (SELECT product_id, units, sales / units AS price FROM weekly WHERE units > 0 AND sales > 0)
SELECT product_id, count(*) AS weeks, avg(price) AS mean_price,
       CASE WHEN min(units) = max(units) THEN 0 ELSE regr_slope(ln(units), ln(price)) END AS elasticity,
       CASE WHEN min(units) < max(units) THEN corr(ln(units), ln(price)) ^ 2 END AS r_squared
FROM priced GROUP BY product_id
HAVING count(*) >= 3 AND max(price) - min(price) > 1e-6 * min(price)
