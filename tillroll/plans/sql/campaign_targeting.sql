WITH s AS (SELECT DISTINCT household_id FROM transaction_lines),
c AS (SELECT household_id, count(DISTINCT campaign_id) AS n FROM campaigns GROUP BY household_id)
SELECT s.household_id, CAST(coalesce(c.n, 0) AS BIGINT) AS n_campaigns_targeted,
       CAST(coalesce(c.n, 0) > 0 AS INTEGER) AS was_targeted
FROM s LEFT JOIN c USING (household_id)
