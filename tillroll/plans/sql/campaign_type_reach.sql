SELECT d.campaign_type, CAST(count(DISTINCT c.household_id) AS BIGINT) AS households, CAST(count(DISTINCT c.campaign_id) AS BIGINT) AS campaigns,
       count(DISTINCT c.household_id) / count(DISTINCT c.campaign_id)::DOUBLE AS households_per_campaign
FROM campaigns c JOIN campaign_descriptions d USING (campaign_id) GROUP BY d.campaign_type
