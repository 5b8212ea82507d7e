WITH c AS (SELECT campaign_id, count(DISTINCT coupon_upc) AS coupons FROM coupons GROUP BY campaign_id)
SELECT campaign_id, CAST(coupons AS BIGINT) AS coupons, avg(coupons) OVER () AS mean_coupons,
       (SELECT campaign_id FROM c ORDER BY coupons DESC, campaign_id LIMIT 1) AS most_campaign,
       (SELECT campaign_id FROM c ORDER BY coupons, campaign_id LIMIT 1) AS fewest_campaign
FROM c
