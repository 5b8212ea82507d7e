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
),
d AS (
  SELECT p.department, round_even(avg(success_rate), 1) AS avg_success, round_even(quantile_cont(success_rate, 0.5), 1) AS median_success,
         count(*) AS products, sum(redeemed_coupons) AS total_redeemed, sum(total_coupons) AS total_available
  FROM tiered t JOIN products p USING (product_id) WHERE p.department IS NOT NULL GROUP BY p.department
),
r AS (SELECT *, round_even(100.0 * total_redeemed / total_available, 1) AS dept_rate FROM d)
SELECT department, avg_success, median_success, CAST(products AS BIGINT) AS products, CAST(total_redeemed AS BIGINT) AS total_redeemed,
       CAST(total_available AS BIGINT) AS total_available, dept_rate,
       row_number() OVER (ORDER BY dept_rate DESC, department) = 1 AS best,
       CAST(count(*) FILTER (WHERE dept_rate > 50) OVER () AS BIGINT) AS above_50
FROM r
