WITH {current_reports}, {master_posts}, {year_posts}
SELECT (SELECT count(*) FROM ordinals) AS awards, (SELECT count(DISTINCT pax_id) FROM ordinals) AS members, (SELECT count(*) FROM earned WHERE code NOT IN (SELECT code FROM achievement_catalog)) AS unknown_codes
