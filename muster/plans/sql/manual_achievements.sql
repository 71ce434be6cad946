WITH {current_reports}, {master_posts}
SELECT DISTINCT pax_id, achievement AS code FROM master_posts
WHERE date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31' AND report_id IS NOT NULL AND achievement IS NOT NULL
