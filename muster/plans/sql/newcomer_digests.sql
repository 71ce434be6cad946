WITH {current_reports}
SELECT l.user_id AS recipient, r.report_id, r.ao, r.date, r.fng_count, r.fngs
FROM current_reports r JOIN (SELECT DISTINCT region, ao, user_id FROM site_leaders) l USING (region, ao)
WHERE r.fng_count > 0 AND r.date BETWEEN DATE '2023-05-29' AND DATE '2023-06-25'
