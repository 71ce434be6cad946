WITH {current_reports}, {master_posts}, {year_posts}
SELECT pax_id, max(qs) AS qsource_sum_month_max, max(bo) AS blackops_sum_month_max FROM monthly_any GROUP BY pax_id
