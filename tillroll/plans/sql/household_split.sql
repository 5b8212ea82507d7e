WITH h AS (SELECT DISTINCT household_id FROM transaction_lines),
o AS (
  SELECT household_id,
         row_number() OVER (ORDER BY md5('42:' || CAST(household_id AS VARCHAR)), household_id) AS position,
         count(*) OVER () AS n
  FROM h
)
SELECT household_id,
       CASE WHEN position <= (7 * n) // 10 THEN 'train'
            WHEN position <= (7 * n) // 10 + (n - (7 * n) // 10) // 2 THEN 'valid'
            ELSE 'test' END AS split,
       CAST(position AS BIGINT) AS position
FROM o
