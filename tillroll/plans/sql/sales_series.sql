SELECT 'day' AS grain, strftime(transaction_timestamp, '%Y-%m-%d') AS period, CAST(count(*) AS BIGINT) AS lines,
       sum(round(sales_value * 100)::BIGINT) / 100.0 AS sales FROM transaction_lines GROUP BY 2
UNION ALL
SELECT 'week', CAST(week AS VARCHAR), count(*), sum(round(sales_value * 100)::BIGINT) / 100.0 FROM transaction_lines GROUP BY 2
UNION ALL
SELECT 'month', strftime(transaction_timestamp, '%Y-%m'), count(*), sum(round(sales_value * 100)::BIGINT) / 100.0 FROM transaction_lines GROUP BY 2
