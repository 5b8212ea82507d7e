WITH s AS (SELECT household_id, sum(round(sales_value * 100)::BIGINT) AS c FROM transaction_lines GROUP BY household_id),
j AS (SELECT d.age, d.household_size, s.c FROM s JOIN demographics d USING (household_id))
SELECT 'age' AS attribute, age AS value, CAST(count(*) AS BIGINT) AS households, sum(c) / count(*) / 100.0 AS mean_spend FROM j WHERE age IS NOT NULL GROUP BY age
UNION ALL
SELECT 'household_size', household_size, count(*), sum(c) / count(*) / 100.0 FROM j WHERE household_size IS NOT NULL GROUP BY household_size
