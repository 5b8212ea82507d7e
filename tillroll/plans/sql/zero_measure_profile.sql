WITH k AS (SELECT count(*) FILTER (WHERE sales_value IS DISTINCT FROM 0 AND retail_disc IS DISTINCT FROM 0 AND coupon_disc IS DISTINCT FROM 0 AND coupon_match_disc IS DISTINCT FROM 0) AS kept, count(*) AS n FROM transaction_lines)
SELECT 'sales_value' AS measure, CAST(count(*) FILTER (WHERE sales_value = 0) AS BIGINT) AS zero_count, max(sales_value) AS max_value, CAST(count(*) FILTER (WHERE sales_value IS NULL) AS BIGINT) AS null_count, CAST(any_value(k.kept) AS BIGINT) AS rows_kept, CAST(any_value(k.n - k.kept) AS BIGINT) AS rows_removed FROM transaction_lines, k
UNION ALL
SELECT 'retail_disc' AS measure, CAST(count(*) FILTER (WHERE retail_disc = 0) AS BIGINT) AS zero_count, max(retail_disc) AS max_value, CAST(count(*) FILTER (WHERE retail_disc IS NULL) AS BIGINT) AS null_count, CAST(any_value(k.kept) AS BIGINT) AS rows_kept, CAST(any_value(k.n - k.kept) AS BIGINT) AS rows_removed FROM transaction_lines, k
UNION ALL
SELECT 'coupon_disc' AS measure, CAST(count(*) FILTER (WHERE coupon_disc = 0) AS BIGINT) AS zero_count, max(coupon_disc) AS max_value, CAST(count(*) FILTER (WHERE coupon_disc IS NULL) AS BIGINT) AS null_count, CAST(any_value(k.kept) AS BIGINT) AS rows_kept, CAST(any_value(k.n - k.kept) AS BIGINT) AS rows_removed FROM transaction_lines, k
UNION ALL
SELECT 'coupon_match_disc' AS measure, CAST(count(*) FILTER (WHERE coupon_match_disc = 0) AS BIGINT) AS zero_count, max(coupon_match_disc) AS max_value, CAST(count(*) FILTER (WHERE coupon_match_disc IS NULL) AS BIGINT) AS null_count, CAST(any_value(k.kept) AS BIGINT) AS rows_kept, CAST(any_value(k.n - k.kept) AS BIGINT) AS rows_removed FROM transaction_lines, k
