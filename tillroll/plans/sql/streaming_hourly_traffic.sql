SELECT store_id, date_trunc('hour', transaction_timestamp) AS hour_start, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT basket_id) AS BIGINT) AS baskets, sum(round(sales_value * 100)::BIGINT) / 100.0 AS sales
FROM transaction_lines GROUP BY ALL
