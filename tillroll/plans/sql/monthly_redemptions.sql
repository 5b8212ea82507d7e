WITH r AS (SELECT month(redemption_date) AS month, count(*) AS n FROM coupon_redemptions GROUP BY 1),
l AS (SELECT month(transaction_timestamp) AS month, count(*) AS n FROM transaction_lines GROUP BY 1)
SELECT CAST(coalesce(r.month, l.month) AS INTEGER) AS month, CAST(coalesce(r.n, 0) AS BIGINT) AS redemptions,
       100.0 * coalesce(r.n, 0) / nullif((SELECT count(*) FROM coupon_redemptions), 0) AS pct,
       CAST(coalesce(l.n, 0) AS BIGINT) AS lines
FROM r FULL JOIN l ON r.month = l.month
