SELECT CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT household_id) AS BIGINT) AS households,
       CAST(count(DISTINCT product_id) AS BIGINT) AS products, CAST(count(DISTINCT store_id) AS BIGINT) AS stores,
       CAST(count(DISTINCT basket_id) AS BIGINT) AS baskets,
       min(CAST(transaction_timestamp AS DATE)) AS first_date, max(CAST(transaction_timestamp AS DATE)) AS last_date,
       CAST(max(CAST(transaction_timestamp AS DATE)) - min(CAST(transaction_timestamp AS DATE)) + 1 AS INTEGER) AS day_span,
       min(week) AS first_week, max(week) AS last_week,
       sum(round(sales_value * 100)::BIGINT) / 100.0 AS total_sales,
       sum(round(sales_value * 100)::BIGINT) / count(*) / 100.0 AS mean_sales,
       quantile_cont(sales_value, 0.5) AS median_sales,
       sum(round(retail_disc * 100)::BIGINT) / 100.0 AS total_retail_disc,
       sum(round(coupon_disc * 100)::BIGINT) / 100.0 AS total_coupon_disc
FROM transaction_lines
