WITH rates AS (
  SELECT r.campaign_id, r.n AS redemptions, c.t AS total_coupons, round_even(100.0 * r.n / c.t, 2) AS rate
  FROM (SELECT campaign_id, count(*) AS n FROM coupon_redemptions GROUP BY campaign_id) r
  JOIN (SELECT campaign_id, count(DISTINCT coupon_upc) AS t FROM coupons GROUP BY campaign_id) c USING (campaign_id)
)
SELECT d.campaign_type, CAST(count(*) AS BIGINT) AS campaigns, avg(rate) AS mean_rate, quantile_cont(rate, 0.5) AS median_rate
FROM rates JOIN campaign_descriptions d USING (campaign_id) WHERE d.campaign_type IS NOT NULL GROUP BY d.campaign_type
