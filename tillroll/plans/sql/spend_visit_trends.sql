WITH e AS (SELECT max(transaction_timestamp) AS t FROM transaction_lines),
w AS (
  SELECT household_id,
         sum(CASE WHEN transaction_timestamp >= e.t - INTERVAL 56 DAY AND transaction_timestamp < e.t - INTERVAL 28 DAY
                  THEN round(sales_value * 100)::BIGINT ELSE 0 END) AS rc,
         sum(CASE WHEN transaction_timestamp >= e.t - INTERVAL 84 DAY AND transaction_timestamp < e.t - INTERVAL 56 DAY
                  THEN round(sales_value * 100)::BIGINT ELSE 0 END) AS pc,
         count(*) FILTER (WHERE transaction_timestamp >= e.t - INTERVAL 56 DAY AND transaction_timestamp < e.t - INTERVAL 28 DAY) AS rl,
         count(*) FILTER (WHERE transaction_timestamp >= e.t - INTERVAL 84 DAY AND transaction_timestamp < e.t - INTERVAL 56 DAY) AS pl
  FROM transaction_lines, e GROUP BY household_id
)
SELECT household_id, rc / 100.0 AS recent_spend, pc / 100.0 AS past_spend,
       CAST(rl AS BIGINT) AS recent_lines, CAST(pl AS BIGINT) AS past_lines,
       CASE WHEN rl > 0 AND pl > 0 AND pc <> 0 THEN (rc - pc) / pc::DOUBLE ELSE 0.0 END AS spend_trend,
       CASE WHEN rl > 0 AND pl > 0 THEN (rl - pl) / pl::DOUBLE ELSE 0.0 END AS visit_trend
FROM w WHERE rl > 0 OR pl > 0
