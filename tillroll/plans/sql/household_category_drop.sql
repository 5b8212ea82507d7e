WITH e AS (SELECT max(transaction_timestamp) AS t FROM transaction_lines),
w AS (
  SELECT l.household_id, l.product_id,
         l.transaction_timestamp >= e.t - INTERVAL 84 DAY AND l.transaction_timestamp < e.t - INTERVAL 56 DAY AS past,
         l.transaction_timestamp >= e.t - INTERVAL 56 DAY AND l.transaction_timestamp < e.t - INTERVAL 28 DAY AS recent
  FROM transaction_lines l, e
  WHERE l.transaction_timestamp >= e.t - INTERVAL 84 DAY AND l.transaction_timestamp < e.t - INTERVAL 28 DAY
),
c AS (
  SELECT w.household_id, p.product_category, bool_or(past) AS p, bool_or(recent) AS r
  FROM w JOIN products p USING (product_id) WHERE p.product_category IS NOT NULL GROUP BY ALL
),
h AS (
  SELECT household_id, count(*) FILTER (WHERE p) AS pc, count(*) FILTER (WHERE r) AS rc, count(*) FILTER (WHERE p AND NOT r) AS dc
  FROM c GROUP BY household_id
)
SELECT a.household_id, CAST(coalesce(pc, 0) AS BIGINT) AS past_categories, CAST(coalesce(rc, 0) AS BIGINT) AS recent_categories,
       CAST(coalesce(dc, 0) AS BIGINT) AS dropped_categories, dc / nullif(pc, 0)::DOUBLE AS drop_share
FROM (SELECT DISTINCT household_id FROM w) a LEFT JOIN h USING (household_id)
