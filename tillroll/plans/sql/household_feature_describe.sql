WITH e AS (SELECT max(transaction_timestamp) AS t FROM transaction_lines),
hh AS (SELECT household_id, max(transaction_timestamp) AS lp FROM transaction_lines GROUP BY household_id),
lab AS (SELECT household_id, CAST(floor(epoch(e.t - lp) / 86400) >= 21 AS INTEGER) AS churn FROM hh, e),
b AS (SELECT household_id, basket_id, sum(round(sales_value * 100)::BIGINT) AS c, count(*) AS k FROM transaction_lines GROUP BY ALL),
f AS (SELECT household_id, sum(c) / 100.0 AS total_spend, sum(k) AS transaction_frequency, sum(c) / count(*) / 100.0 AS average_basket_size FROM b GROUP BY ALL),
l AS (SELECT t.household_id, p.department, p.product_category FROM transaction_lines t LEFT JOIN products p USING (product_id)),
pf AS (SELECT household_id, count(DISTINCT department) AS department_diversity, count(DISTINCT product_category) AS category_diversity FROM l GROUP BY ALL),
ct AS (SELECT household_id, count(DISTINCT campaign_id) AS n FROM campaigns GROUP BY ALL),
h AS (
  SELECT lab.household_id, lab.churn, total_spend, transaction_frequency, average_basket_size,
         department_diversity, category_diversity, coalesce(ct.n, 0) AS n_campaigns_targeted
  FROM lab JOIN f USING (household_id) JOIN pf USING (household_id) LEFT JOIN ct USING (household_id)
),
long AS (
  SELECT churn, 'total_spend' AS feature, total_spend::DOUBLE AS value FROM h
  UNION ALL SELECT churn, 'transaction_frequency', transaction_frequency::DOUBLE FROM h
  UNION ALL SELECT churn, 'average_basket_size', average_basket_size::DOUBLE FROM h
  UNION ALL SELECT churn, 'department_diversity', department_diversity::DOUBLE FROM h
  UNION ALL SELECT churn, 'category_diversity', category_diversity::DOUBLE FROM h
  UNION ALL SELECT churn, 'n_campaigns_targeted', n_campaigns_targeted::DOUBLE FROM h
),
tagged AS (SELECT feature, value, 'all' AS grp FROM long UNION ALL SELECT feature, value, CAST(churn AS VARCHAR) FROM long)
SELECT feature, grp, CAST(count(value) AS BIGINT) AS n, avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM tagged GROUP BY ALL
