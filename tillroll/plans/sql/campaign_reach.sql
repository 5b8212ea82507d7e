WITH c AS (SELECT campaign_id, count(*) AS target_rows, count(DISTINCT household_id) AS households FROM campaigns GROUP BY campaign_id)
SELECT campaign_id, CAST(target_rows AS BIGINT) AS target_rows, CAST(households AS BIGINT) AS households,
       avg(target_rows) OVER () AS mean_rows, CAST(max(target_rows) OVER () AS BIGINT) AS largest_rows,
       CAST(min(target_rows) OVER () AS BIGINT) AS smallest_rows
FROM c
