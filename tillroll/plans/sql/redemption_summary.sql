WITH h AS (SELECT household_id, count(*) AS k FROM coupon_redemptions GROUP BY household_id)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM coupon_redemptions) AS events,
       (SELECT CAST(count(DISTINCT coupon_upc) AS BIGINT) FROM coupon_redemptions) AS coupons_redeemed,
       CAST(count(*) AS BIGINT) AS households,
       100.0 * (SELECT count(DISTINCT coupon_upc) FROM coupon_redemptions) / (SELECT count(DISTINCT coupon_upc) FROM coupons) AS pct_coupons_redeemed,
       100.0 * count(*) / (SELECT count(*) FROM demographics) AS pct_of_demographics,
       avg(k) AS mean_per_household, CAST(max(k) AS BIGINT) AS max_per_household,
       CAST(count(*) FILTER (WHERE k = 1) AS BIGINT) AS exactly_one, CAST(count(*) FILTER (WHERE k >= 5) AS BIGINT) AS five_plus
FROM h
