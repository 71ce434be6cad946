WITH {current_reports}, {master_posts},
m AS (SELECT DISTINCT pax_id, achievement AS code FROM master_posts
      WHERE date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31' AND report_id IS NOT NULL AND achievement IS NOT NULL
        AND achievement IN (SELECT code FROM achievement_catalog WHERE metric IS NULL))
SELECT pax_id,
  CASE WHEN bool_or(code = 'iron') THEN true END AS iron,
  CASE WHEN bool_or(code = 'mudrun') THEN true END AS mudrun,
  CASE WHEN bool_or(code = 'first_lead') THEN true END AS first_lead,
  CASE WHEN bool_or(code = 'relay_team') THEN true END AS relay_team,
  CASE WHEN bool_or(code = 'summit') THEN true END AS summit
FROM m GROUP BY pax_id
