WITH {current_reports}, {master_posts}
SELECT report_id, title, achievement, points FROM parsed
