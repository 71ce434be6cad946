WITH {current_reports}, {master_posts}
SELECT report_id, ruck_flag, qsource_flag, blackops_flag, forge_flag,
       NOT ruck_flag AND NOT qsource_flag AND NOT blackops_flag
         AND NOT coalesce(ao IN ('1st-f', '2nd-f', '3rd-f'), false) AS bd_flag
FROM flagged
