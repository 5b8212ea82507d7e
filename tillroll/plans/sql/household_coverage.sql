WITH s AS (SELECT DISTINCT household_id FROM transaction_lines WHERE household_id IS NOT NULL),
d AS (SELECT DISTINCT household_id FROM demographics WHERE household_id IS NOT NULL),
c AS (SELECT DISTINCT household_id FROM campaigns WHERE household_id IS NOT NULL)
SELECT 'demographics' AS right_table,
       (SELECT CAST(count(*) AS BIGINT) FROM s WHERE household_id NOT IN (SELECT household_id FROM d)) AS left_only,
       (SELECT CAST(count(*) AS BIGINT) FROM d WHERE household_id NOT IN (SELECT household_id FROM s)) AS right_only,
       (SELECT CAST(count(*) AS BIGINT) FROM s WHERE household_id IN (SELECT household_id FROM d)) AS both,
       100.0 * (SELECT count(*) FROM s WHERE household_id IN (SELECT household_id FROM d)) / (SELECT count(*) FROM s) AS coverage_pct
UNION ALL
SELECT 'campaigns',
       (SELECT count(*) FROM s WHERE household_id NOT IN (SELECT household_id FROM c)),
       (SELECT count(*) FROM c WHERE household_id NOT IN (SELECT household_id FROM s)),
       (SELECT count(*) FROM s WHERE household_id IN (SELECT household_id FROM c)),
       100.0 * (SELECT count(*) FROM s WHERE household_id IN (SELECT household_id FROM c)) / (SELECT count(*) FROM s)
