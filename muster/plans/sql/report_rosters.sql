WITH {current_reports}, {master_posts}
SELECT DISTINCT report_id, pax_id, list_contains(leaders, pax_id) AS q_flag FROM rostered
