WITH h AS (SELECT DISTINCT household_id FROM transaction_lines),
o AS (
  SELECT household_id, row_number() OVER (ORDER BY md5('42:' || CAST(household_id AS VARCHAR)), household_id) AS pos,
         count(*) OVER () AS n FROM h
)
SELECT d.household_id,
       CASE WHEN pos <= (7 * n) // 10 THEN 'train'
            WHEN pos <= (7 * n) // 10 + (n - (7 * n) // 10) // 2 THEN 'valid' ELSE 'test' END AS split,
       age,
       CASE WHEN income IN ('100-124K', '125-149K', '150-174K', '175-199K', '200-249K', '250K+') THEN '100K+' ELSE income END AS income,
       household_size, household_comp, kids_count
FROM demographics d JOIN o USING (household_id)
