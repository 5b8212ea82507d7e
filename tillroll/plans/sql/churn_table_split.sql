WITH h AS (SELECT DISTINCT household_id FROM transaction_lines),
o AS (SELECT household_id, row_number() OVER (ORDER BY md5('42:' || CAST(household_id AS VARCHAR)), household_id) AS pos, count(*) OVER () AS n FROM h),
s AS (
  SELECT household_id, CASE WHEN pos <= (7 * n) // 10 THEN 'train'
              WHEN pos <= (7 * n) // 10 + (n - (7 * n) // 10) // 2 THEN 'valid' ELSE 'test' END AS split FROM o
),
t AS (SELECT s.split, l.* FROM transaction_lines l JOIN s USING (household_id)),
d AS (SELECT s.split, x.household_id, x.age, x.income, x.household_size, x.household_comp, x.kids_count FROM demographics x JOIN s USING (household_id)),
c AS (SELECT s.split, x.* FROM campaigns x JOIN s USING (household_id)),
st AS (
  SELECT 'transaction_lines' AS table_name, split, count(*) AS rows, count(DISTINCT household_id) AS households,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM t t2 WHERE t2.split = t.split)) AS repeated_rows FROM t GROUP BY split
  UNION ALL
  SELECT 'demographics', split, count(*), count(DISTINCT household_id),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM d d2 WHERE d2.split = d.split)) FROM d GROUP BY split
  UNION ALL
  SELECT 'campaigns', split, count(*), count(DISTINCT household_id),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM c c2 WHERE c2.split = c.split)) FROM c GROUP BY split
)
SELECT g.table_name, g.split, CAST(coalesce(rows, 0) AS BIGINT) AS rows, CAST(coalesce(households, 0) AS BIGINT) AS households,
       CAST(coalesce(repeated_rows, 0) AS BIGINT) AS repeated_rows
FROM (SELECT * FROM (VALUES ('transaction_lines'), ('demographics'), ('campaigns')) a(table_name),
                    (VALUES ('train'), ('valid'), ('test')) b(split)) g
LEFT JOIN st USING (table_name, split)
