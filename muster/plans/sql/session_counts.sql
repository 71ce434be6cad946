WITH {current_reports},
rep AS (
  SELECT c.id AS ao_id, r.date, count(*) AS reports
  FROM current_reports r JOIN channel_directory c ON c.region = r.region AND c.name = r.ao
  GROUP BY ALL),
lg AS (SELECT ao_id, date, count(user_id) AS log_rows FROM attendance_log GROUP BY ALL)
SELECT coalesce(rep.ao_id, lg.ao_id) AS ao_id, coalesce(rep.date, lg.date) AS date,
       coalesce(rep.reports, 0) AS reports, coalesce(lg.log_rows, 0) AS log_rows
FROM rep FULL OUTER JOIN lg ON rep.ao_id = lg.ao_id AND rep.date = lg.date
