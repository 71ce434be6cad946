SELECT l.ao_id, l.date, c.name AS ao,
       count(l.user_id) AS log_rows,
       count(DISTINCT l.user_id) AS members,
       count(DISTINCT l.q_user_id) AS leaders,
       count(*) FILTER (WHERE epoch_us(l.logged_at) > (epoch_us(l.date::TIMESTAMP) + 7 * 86400000000)) AS late_rows
FROM attendance_log l LEFT JOIN channel_directory c ON c.id = l.ao_id
GROUP BY l.ao_id, l.date, c.name
