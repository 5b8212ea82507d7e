WITH e AS (SELECT max(transaction_timestamp) AS t FROM transaction_lines),
h AS (
  SELECT household_id, max(transaction_timestamp) AS lp FROM transaction_lines GROUP BY household_id
),
o AS (
  SELECT household_id,
         row_number() OVER (ORDER BY md5('42:' || CAST(household_id AS VARCHAR)), household_id) AS pos,
         count(*) OVER () AS n
  FROM h
),
b AS (
  SELECT household_id, basket_id, sum(round(sales_value * 100)::BIGINT) AS c, count(*) AS k
  FROM transaction_lines GROUP BY household_id, basket_id
),
f AS (
  SELECT household_id, sum(c) / 100.0 AS total_spend, CAST(sum(k) AS BIGINT) AS transaction_frequency,
         sum(c) / count(*) / 100.0 AS average_basket_size
  FROM b GROUP BY household_id
)
SELECT h.household_id,
       CASE WHEN pos <= (7 * n) // 10 THEN 'train'
            WHEN pos <= (7 * n) // 10 + (n - (7 * n) // 10) // 2 THEN 'valid' ELSE 'test' END AS split,
       CAST(floor(epoch(e.t - h.lp) / 86400) >= 21 AS INTEGER) AS churn,
       total_spend, transaction_frequency, average_basket_size,
       CASE WHEN total_spend > -1 THEN ln(1 + total_spend) END AS log_total_spend,
       CASE WHEN transaction_frequency > -1 THEN ln(1 + transaction_frequency) END AS log_transaction_frequency,
       CASE WHEN average_basket_size > -1 THEN ln(1 + average_basket_size) END AS log_average_basket_size
FROM h JOIN o USING (household_id) JOIN f USING (household_id), e
