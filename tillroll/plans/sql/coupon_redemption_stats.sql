WITH perf AS (
  SELECT c.coupon_upc, count(DISTINCT product_id) AS products_covered, min(campaign_id) AS first_campaign,
         coalesce((SELECT count(*) FROM coupon_redemptions r WHERE r.coupon_upc = c.coupon_upc), 0) AS redemptions
  FROM coupons c GROUP BY c.coupon_upc
)
SELECT CAST(count(*) AS BIGINT) AS coupons, CAST(count(*) FILTER (WHERE redemptions > 0) AS BIGINT) AS redeemed,
       100.0 * count(*) FILTER (WHERE redemptions > 0) / nullif(count(*), 0) AS pct_redeemed,
       CAST(coalesce(sum(redemptions), 0) AS BIGINT) AS total_redemptions, avg(redemptions) AS mean_redemptions,
       avg(redemptions) FILTER (WHERE redemptions > 0) AS redeemed_mean,
       quantile_cont(redemptions, 0.5) FILTER (WHERE redemptions > 0) AS redeemed_median,
       stddev_samp(redemptions) FILTER (WHERE redemptions > 0) AS redeemed_sd,
       quantile_cont(redemptions, 0.75) FILTER (WHERE redemptions > 0) AS redeemed_p75,
       quantile_cont(redemptions, 0.95) FILTER (WHERE redemptions > 0) AS redeemed_p95,
       CAST(max(redemptions) FILTER (WHERE redemptions > 0) AS BIGINT) AS redeemed_max,
       CAST(count(*) FILTER (WHERE redemptions > 50) AS BIGINT) AS above_50
FROM perf
