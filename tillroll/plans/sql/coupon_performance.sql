WITH perf AS (
  SELECT c.coupon_upc, count(DISTINCT product_id) AS products_covered, min(campaign_id) AS first_campaign,
         coalesce((SELECT count(*) FROM coupon_redemptions r WHERE r.coupon_upc = c.coupon_upc), 0) AS redemptions
  FROM coupons c GROUP BY c.coupon_upc
)
SELECT coupon_upc, CAST(products_covered AS BIGINT) AS products_covered, first_campaign, CAST(redemptions AS BIGINT) AS redemptions,
       CAST(row_number() OVER (ORDER BY redemptions DESC, coupon_upc) AS INTEGER) AS redemption_rank
FROM perf
