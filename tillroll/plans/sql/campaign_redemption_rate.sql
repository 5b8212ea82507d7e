WITH rates AS (
  SELECT r.campaign_id, r.n AS redemptions, c.t AS total_coupons, round_even(100.0 * r.n / c.t, 2) AS rate
  FROM (SELECT campaign_id, count(*) AS n FROM coupon_redemptions GROUP BY campaign_id) r
  JOIN (SELECT campaign_id, count(DISTINCT coupon_upc) AS t FROM coupons GROUP BY campaign_id) c USING (campaign_id)
)
SELECT campaign_id, CAST(redemptions AS BIGINT) AS redemptions, CAST(total_coupons AS BIGINT) AS total_coupons, rate,
       d.campaign_type, CAST(row_number() OVER (ORDER BY rate DESC, campaign_id) AS INTEGER) AS rate_rank
FROM rates LEFT JOIN campaign_descriptions d USING (campaign_id)
