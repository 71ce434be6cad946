WITH {current_reports}, {master_posts},
both_sources AS (
  SELECT DISTINCT ON (report_id, pax_id) pax_id, date, 1 AS r, 0 AS l, report_id FROM rostered
  UNION ALL
  SELECT user_id, date, 0, 1, NULL FROM attendance_log)
SELECT pax_id, sum(r)::BIGINT AS report_posts, sum(l)::BIGINT AS log_rows, min(date) AS first_date, max(date) AS last_date
FROM both_sources WHERE pax_id NOT IN (SELECT id FROM member_directory WHERE id IS NOT NULL)
GROUP BY pax_id
