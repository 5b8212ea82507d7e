WITH codes AS (
  SELECT 'display' AS channel, display_location AS code FROM promotions
  UNION ALL SELECT 'mailer', mailer_location FROM promotions
),
tot AS (SELECT channel, count(*) AS n, count(*) FILTER (WHERE code IS DISTINCT FROM '0') AS used FROM codes GROUP BY channel),
c AS (SELECT channel, code, count(*) AS rows FROM codes WHERE code IS NOT NULL GROUP BY ALL),
r AS (SELECT c.*, row_number() OVER (PARTITION BY channel ORDER BY rows DESC, code) AS code_rank FROM c)
SELECT r.channel, code, CAST(rows AS BIGINT) AS rows, 100.0 * rows / tot.n AS pct, CAST(code_rank AS INTEGER) AS code_rank,
       100.0 * tot.used / tot.n AS usage_pct
FROM r JOIN tot USING (channel) WHERE code_rank <= 10
