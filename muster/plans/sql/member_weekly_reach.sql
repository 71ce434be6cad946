WITH {current_reports}, {master_posts},
first AS (SELECT pax_id, min(date) AS first_date FROM master_posts GROUP BY pax_id)
SELECT p.ao_id, p.week_monday, count(DISTINCT p.pax_id) AS members,
       count(DISTINCT p.pax_id) FILTER (WHERE date_trunc('week', f.first_date)::DATE = p.week_monday) AS first_timers,
       count(DISTINCT p.pax_id) FILTER (WHERE date_trunc('week', f.first_date)::DATE <> p.week_monday) AS returning
FROM master_posts p JOIN first f USING (pax_id)
WHERE p.ao_id IS NOT NULL
GROUP BY p.ao_id, p.week_monday
