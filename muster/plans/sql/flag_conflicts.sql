WITH {current_reports}, {master_posts}
SELECT report_id,
       CASE WHEN qsource_flag AND blackops_flag THEN 'qsource_blackops' ELSE 'forge_mixed' END AS conflict
FROM flagged
WHERE (qsource_flag AND blackops_flag) OR (forge_flag AND (ruck_flag OR blackops_flag OR qsource_flag))
