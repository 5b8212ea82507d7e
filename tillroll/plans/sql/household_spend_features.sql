WITH b AS (
  SELECT household_id, basket_id, sum(round(sales_value * 100)::BIGINT) AS c, count(*) AS k
  FROM transaction_lines GROUP BY household_id, basket_id
)
SELECT household_id, sum(c) / 100.0 AS total_spend, CAST(sum(k) AS BIGINT) AS transaction_frequency,
       CAST(count(*) AS BIGINT) AS baskets, sum(c) / count(*) / 100.0 AS average_basket_size
FROM b GROUP BY household_id
