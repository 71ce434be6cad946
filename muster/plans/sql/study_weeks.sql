WITH {current_reports}, {master_posts}
SELECT pax_id, count(DISTINCT week_monday) AS qsource_week_count FROM master_posts
WHERE date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31' AND qsource_flag GROUP BY pax_id
