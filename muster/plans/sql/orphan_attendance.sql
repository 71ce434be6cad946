SELECT ao_id, count(*) AS log_rows, count(DISTINCT user_id) AS members,
       min(date) AS first_date, max(date) AS last_date
FROM attendance_log
WHERE ao_id NOT IN (SELECT id FROM channel_directory)
GROUP BY ao_id
