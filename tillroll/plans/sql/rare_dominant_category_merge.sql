WITH h AS (SELECT DISTINCT household_id FROM transaction_lines),
o AS (SELECT household_id, row_number() OVER (ORDER BY md5('42:' || CAST(household_id AS VARCHAR)), household_id) AS pos, count(*) OVER () AS n FROM h),
s AS (
  SELECT household_id, CASE WHEN pos <= (7 * n) // 10 THEN 'train'
              WHEN pos <= (7 * n) // 10 + (n - (7 * n) // 10) // 2 THEN 'valid' ELSE 'test' END AS split FROM o
),
cat AS (
  SELECT t.household_id, p.product_category, count(*) AS k FROM transaction_lines t JOIN products p USING (product_id)
  WHERE p.product_category IS NOT NULL GROUP BY ALL
),
dom AS (SELECT household_id, product_category AS dominant_category FROM cat QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY k DESC, product_category) = 1),
x AS (SELECT s.household_id, s.split, dom.dominant_category FROM s LEFT JOIN dom USING (household_id)),
kept AS (SELECT dominant_category FROM x WHERE split = 'train' AND dominant_category IS NOT NULL GROUP BY 1 HAVING count(*) >= 30)
SELECT household_id, split, dominant_category,
       CASE WHEN dominant_category IN (SELECT dominant_category FROM kept) THEN dominant_category ELSE 'Other' END AS merged_category
FROM x
