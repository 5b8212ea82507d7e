SELECT campaign_id, campaign_type, CAST(end_date - start_date AS INTEGER) AS duration_days,
       avg(end_date - start_date) OVER () AS mean_days, CAST(min(end_date - start_date) OVER () AS INTEGER) AS min_days,
       CAST(max(end_date - start_date) OVER () AS INTEGER) AS max_days
FROM campaign_descriptions
