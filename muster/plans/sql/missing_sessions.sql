WITH {current_reports},
rep AS (
  SELECT DISTINCT c.id AS ao_id, r.date
  FROM current_reports r JOIN channel_directory c ON c.region = r.region AND c.name = r.ao),
lg AS (SELECT ao_id, date, count(user_id) AS pax_count FROM attendance_log GROUP BY ALL)
SELECT lg.ao_id, lg.date, c.name AS ao, lg.pax_count
FROM lg LEFT JOIN channel_directory c ON c.id = lg.ao_id
WHERE NOT EXISTS (SELECT 1 FROM rep WHERE rep.ao_id = lg.ao_id AND rep.date = lg.date)
