WITH {current_reports}, {master_posts},
fx AS (SELECT pax, date, bool_or(q_flag) AS q_flag_after FROM q_overrides GROUP BY ALL)
SELECT n.session_id, n.pax_id, n.q_flag AS q_flag_before, fx.q_flag_after
FROM named n JOIN fx ON fx.pax = n.pax AND fx.date = n.date
