WITH e AS (SELECT CAST(max(transaction_timestamp) AS DATE) AS d FROM transaction_lines),
r AS (SELECT household_id, count(*) AS n, max(redemption_date) AS last FROM coupon_redemptions GROUP BY household_id),
p AS (
  SELECT DISTINCT product_id, store_id, week FROM promotions
  WHERE display_location IS DISTINCT FROM '0' OR mailer_location IS DISTINCT FROM '0'
),
l AS (
  SELECT t.household_id, count(*) AS lines, count(p.product_id) AS promoted
  FROM transaction_lines t LEFT JOIN p ON p.product_id = t.product_id AND p.store_id = t.store_id AND p.week = t.week
  GROUP BY t.household_id
)
SELECT l.household_id, CAST(coalesce(r.n, 0) AS BIGINT) AS redemptions, CAST(e.d - r.last AS INTEGER) AS days_since_last_redemption,
       promoted / lines::DOUBLE AS promoted_share
FROM l LEFT JOIN r USING (household_id), e
