WITH e AS (SELECT max(transaction_timestamp) AS t FROM transaction_lines),
hh AS (SELECT household_id, max(transaction_timestamp) AS lp FROM transaction_lines GROUP BY household_id),
ord AS (
  SELECT household_id, CAST(floor(epoch(e.t - lp) / 86400) >= 21 AS INTEGER) AS churn,
         row_number() OVER (ORDER BY md5('42:' || CAST(household_id AS VARCHAR)), household_id) AS pos,
         count(*) OVER () AS n
  FROM hh, e
),
train AS (SELECT household_id, churn FROM ord WHERE pos <= (7 * n) // 10),
l AS (SELECT t.*, p.department, p.product_category FROM transaction_lines t LEFT JOIN products p USING (product_id)),
pf AS (
  SELECT household_id, count(DISTINCT department) AS dd,
         sum(coalesce(round(abs(retail_disc) * 100)::BIGINT + round(abs(coupon_disc) * 100)::BIGINT
                      + round(abs(coupon_match_disc) * 100)::BIGINT, 0)) / count(DISTINCT basket_id) / 100.0 AS disc
  FROM l GROUP BY household_id
),
cat AS (SELECT household_id, product_category, count(*) AS k FROM l WHERE product_category IS NOT NULL GROUP BY ALL),
dom AS (
  SELECT household_id, product_category AS dom FROM (
    SELECT *, row_number() OVER (PARTITION BY household_id ORDER BY k DESC, product_category) AS r FROM cat) WHERE r = 1
),
h AS (SELECT t.household_id, t.churn, pf.dd, pf.disc, dom.dom FROM train t JOIN pf USING (household_id) LEFT JOIN dom USING (household_id)),
top AS (SELECT dom FROM h WHERE dom IS NOT NULL GROUP BY dom ORDER BY count(*) DESC, dom LIMIT 10),
cnt AS (SELECT dom, churn, count(*) AS k FROM h GROUP BY ALL)
SELECT 'category' AS kind, top.dom AS dominant_category, c.churn, CAST(coalesce(k, 0) AS BIGINT) AS households,
       CAST(NULL AS DOUBLE) AS median_department_diversity, CAST(NULL AS DOUBLE) AS median_avg_discount
FROM top CROSS JOIN (VALUES (0), (1)) c(churn) LEFT JOIN cnt ON cnt.dom = top.dom AND cnt.churn = c.churn
UNION ALL
SELECT 'median', NULL, churn, CAST(count(*) AS BIGINT), quantile_cont(dd, 0.5), quantile_cont(disc, 0.5) FROM h GROUP BY churn
