WITH w AS (SELECT household_id, week, sum(round(sales_value * 100)::BIGINT) AS c FROM transaction_lines GROUP BY ALL),
span AS (SELECT household_id, min(week) AS lo, max(week) AS hi FROM w GROUP BY household_id),
g AS (SELECT household_id, CAST(wk AS BIGINT) AS week FROM span, range(lo, hi + 1) r(wk)),
f AS (SELECT g.household_id, g.week, coalesce(w.c, 0) AS c FROM g LEFT JOIN w USING (household_id, week))
SELECT household_id, week, c / 100.0 AS spend,
       sum(c) OVER (PARTITION BY household_id ORDER BY week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
       / count(*) OVER (PARTITION BY household_id ORDER BY week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) / 100.0 AS moving_avg_4w
FROM f
