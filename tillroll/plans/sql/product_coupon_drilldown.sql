WITH target AS (
  SELECT product_id FROM coupons GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1
),
mine AS (SELECT c.* FROM coupons c JOIN target USING (product_id)),
upcs AS (SELECT DISTINCT coupon_upc FROM mine),
red AS (SELECT r.* FROM coupon_redemptions r WHERE coupon_upc IN (SELECT coupon_upc FROM upcs))
SELECT target.product_id,
       (SELECT CAST(count(*) AS BIGINT) FROM mine) AS coupon_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM upcs) AS coupons,
       (SELECT CAST(count(*) AS BIGINT) FROM red) AS redemptions,
       (SELECT CAST(count(DISTINCT coupon_upc) AS BIGINT) FROM red) AS redeemed_coupons,
       (SELECT CAST(count(DISTINCT household_id) AS BIGINT) FROM red) AS households,
       (SELECT CAST(count(DISTINCT c.product_id) AS BIGINT) FROM coupons c
         WHERE c.coupon_upc IN (SELECT coupon_upc FROM upcs) AND c.product_id <> target.product_id) AS related_products
FROM target
