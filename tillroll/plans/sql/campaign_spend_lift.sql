WITH lines AS (SELECT household_id, CAST(transaction_timestamp AS DATE) AS day, sales_value FROM transaction_lines),
span AS (SELECT min(day) AS lo, max(day) AS hi FROM lines),
households AS (SELECT DISTINCT household_id FROM lines),
periods AS (
  SELECT campaign_id, campaign_type, 'during' AS period, greatest(start_date, lo) AS a, least(end_date, hi) AS b FROM campaign_descriptions, span
  UNION ALL
  SELECT campaign_id, campaign_type, 'before', greatest(start_date - CAST(end_date - start_date + 1 AS INTEGER), lo), least(start_date - 1, hi) FROM campaign_descriptions, span
),
membership AS (
  SELECT p.campaign_id, h.household_id, c.household_id IS NOT NULL AS targeted
  FROM campaign_descriptions p CROSS JOIN households h
  LEFT JOIN (SELECT DISTINCT campaign_id, household_id FROM campaigns) c ON c.campaign_id = p.campaign_id AND c.household_id = h.household_id
),
sizes AS (SELECT campaign_id, count(*) FILTER (targeted) AS t, count(*) FILTER (NOT targeted) AS o FROM membership GROUP BY campaign_id),
spent AS (
  SELECT p.campaign_id, period, coalesce(sum(sales_value) FILTER (targeted), 0) AS t, coalesce(sum(sales_value) FILTER (NOT targeted), 0) AS o
  FROM periods p JOIN lines l ON day BETWEEN a AND b JOIN membership m ON m.campaign_id = p.campaign_id AND m.household_id = l.household_id
  GROUP BY ALL
),
rates AS (
  SELECT p.campaign_id, campaign_type, s.t AS targeted_households, s.o AS other_households, p.period,
         CASE WHEN s.t > 0 AND b >= a THEN coalesce(x.t, 0) / (s.t * (b - a + 1)) END AS t,
         CASE WHEN s.o > 0 AND b >= a THEN coalesce(x.o, 0) / (s.o * (b - a + 1)) END AS o
  FROM periods p JOIN sizes s USING (campaign_id) LEFT JOIN spent x ON x.campaign_id = p.campaign_id AND x.period = p.period
)
SELECT campaign_id, d.campaign_type, d.targeted_households, d.other_households, b.t AS targeted_before, d.t AS targeted_during,
       b.o AS other_before, d.o AS other_during, (d.t - b.t) - (d.o - b.o) AS lift
FROM (SELECT * FROM rates WHERE period = 'during') d JOIN (SELECT * FROM rates WHERE period = 'before') b USING (campaign_id)
