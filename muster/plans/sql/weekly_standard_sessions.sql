WITH {current_reports}, {master_posts}
SELECT week_monday,
       count(DISTINCT session_id) FILTER (WHERE NOT ruck_flag AND NOT qsource_flag AND NOT blackops_flag) AS sessions
FROM master_posts GROUP BY week_monday
