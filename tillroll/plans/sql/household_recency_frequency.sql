WITH e AS (SELECT max(transaction_timestamp) AS t FROM transaction_lines),
b AS (SELECT household_id, basket_id, min(transaction_timestamp) AS bt, sum(round(sales_value * 100)::BIGINT) AS c FROM transaction_lines GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY household_id ORDER BY bt DESC, basket_id DESC) AS rn FROM b),
g AS (
  SELECT household_id,
         CAST(floor(epoch(max(bt) FILTER (WHERE rn = 1) - max(bt) FILTER (WHERE rn = 2)) / 86400) AS BIGINT) AS last_gap_days,
         sum(c) / count(*) / 100.0 AS average_order_value
  FROM r GROUP BY household_id
),
t AS (
  SELECT household_id, count(*) FILTER (WHERE transaction_timestamp >= e.t - INTERVAL 28 DAY AND transaction_timestamp <= e.t) AS trailing_lines
  FROM transaction_lines, e GROUP BY household_id
)
SELECT household_id, last_gap_days, CAST(trailing_lines AS BIGINT) AS trailing_lines, average_order_value
FROM t JOIN g USING (household_id)
