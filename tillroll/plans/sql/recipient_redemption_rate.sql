WITH rec AS (SELECT DISTINCT household_id FROM campaigns WHERE campaign_id IN (SELECT campaign_id FROM coupons)),
red AS (SELECT household_id FROM rec WHERE household_id IN (SELECT household_id FROM coupon_redemptions))
SELECT (SELECT CAST(count(*) AS BIGINT) FROM rec) AS recipients, (SELECT CAST(count(*) AS BIGINT) FROM red) AS redeemers,
       100.0 * (SELECT count(*) FROM red) / nullif((SELECT count(*) FROM rec), 0) AS pct
