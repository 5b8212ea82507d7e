WITH h AS (SELECT household_id, count(*) AS k FROM campaigns GROUP BY household_id)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM campaigns) AS exposures,
       (SELECT CAST(count(DISTINCT campaign_id) AS BIGINT) FROM campaigns) AS campaigns,
       CAST(count(*) AS BIGINT) AS households,
       100.0 * count(*) / (SELECT count(*) FROM demographics) AS pct_of_demographics,
       avg(k) AS mean_per_household, quantile_cont(k, 0.5) AS median_per_household, CAST(max(k) AS BIGINT) AS max_per_household,
       CAST(count(*) FILTER (WHERE k = 1) AS BIGINT) AS exactly_one, CAST(count(*) FILTER (WHERE k >= 5) AS BIGINT) AS five_plus
FROM h
