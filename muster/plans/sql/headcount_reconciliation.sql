WITH {current_reports}, {master_posts},
per_report AS (SELECT report_id, count(DISTINCT pax_id) AS n FROM rostered GROUP BY report_id),
parsed_days AS (
  SELECT r.ao_id, r.date, sum(coalesce(p.n, 0))::BIGINT AS parsed
  FROM resolved r LEFT JOIN per_report p USING (report_id) WHERE r.ao_id IS NOT NULL GROUP BY ALL),
logged AS (SELECT ao_id, date, count(user_id) AS logged FROM attendance_log GROUP BY ALL)
SELECT l.ao_id, l.date, l.logged, p.parsed, p.parsed - l.logged AS difference
FROM logged l LEFT JOIN parsed_days p ON p.ao_id = l.ao_id AND p.date = l.date
