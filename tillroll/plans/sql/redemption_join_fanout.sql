SELECT (SELECT CAST(count(*) AS BIGINT) FROM coupon_redemptions) AS left_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM coupons) AS right_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM coupon_redemptions r JOIN coupons c USING (coupon_upc)) AS joined_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM coupon_redemptions r WHERE coupon_upc NOT IN (SELECT coupon_upc FROM coupons)) AS unmatched_left,
       (SELECT count(*) FROM coupon_redemptions r JOIN coupons c USING (coupon_upc))
         / nullif((SELECT count(*) FROM coupon_redemptions), 0)::DOUBLE AS factor
