WITH {current_reports},
logged AS (
  SELECT ao_id, date, count(user_id) AS pax_count, list(DISTINCT q_user_id) FILTER (q_user_id IS NOT NULL) AS leaders
  FROM attendance_log WHERE date <= DATE '2023-06-25' GROUP BY ALL),
unreported AS (
  SELECT l.*, c.name AS ao, c.region FROM logged l LEFT JOIN channel_directory c ON c.id = l.ao_id
  WHERE NOT EXISTS (SELECT 1 FROM current_reports r WHERE r.region = c.region AND r.ao = c.name AND r.date = l.date))
SELECT ao_id, date, unnest(coalesce(leaders, [(SELECT min(s.user_id) FROM site_leaders s
                                               WHERE s.region = u.region AND s.ao = u.ao)])) AS recipient,
       ao, pax_count, date_diff('day', date, DATE '2023-06-25')::INTEGER AS days_open
FROM unreported u
