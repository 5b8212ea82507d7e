SELECT household_id, sum(round(sales_value * 100)::BIGINT) / 100.0 AS total_spend, CAST(count(*) AS BIGINT) AS transaction_frequency,
       CAST(count(DISTINCT basket_id) AS BIGINT) AS baskets, min(week) AS first_week, max(week) AS last_week
FROM transaction_lines GROUP BY household_id
