WITH succ AS (
  SELECT product_id, count(DISTINCT coupon_upc) AS total_coupons, count(DISTINCT campaign_id) AS total_campaigns,
         count(DISTINCT CASE WHEN coupon_upc IN (SELECT coupon_upc FROM coupon_redemptions) THEN coupon_upc END) AS redeemed_coupons,
         count(DISTINCT CASE WHEN coupon_upc IN (SELECT coupon_upc FROM coupon_redemptions) THEN campaign_id END) AS redeemed_campaigns
  FROM coupons GROUP BY product_id HAVING count(DISTINCT coupon_upc) >= 3
),
rated AS (
  SELECT *, 100.0 * redeemed_coupons / total_coupons AS success_rate FROM succ
),
tiered AS (
  SELECT *, CASE WHEN success_rate = 100 THEN 'High' WHEN success_rate >= 75 THEN 'Good'
                 WHEN success_rate >= 25 THEN 'Average' ELSE 'Under' END AS tier FROM rated
)
SELECT product_id, CAST(total_coupons AS BIGINT) AS total_coupons, CAST(total_campaigns AS BIGINT) AS total_campaigns,
       CAST(redeemed_coupons AS BIGINT) AS redeemed_coupons, CAST(redeemed_campaigns AS BIGINT) AS redeemed_campaigns,
       success_rate, tier
FROM tiered
