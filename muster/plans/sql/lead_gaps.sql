WITH {current_reports}, {master_posts},
d AS (SELECT DISTINCT pax_id, date FROM master_posts WHERE q_flag),
g AS (SELECT *, date - lag(date) OVER (PARTITION BY pax_id ORDER BY date) AS gap FROM d)
SELECT pax_id, count(*) AS lead_days, avg(gap) AS mean_gap_days, max(gap) AS longest_gap_days,
       arg_max(gap, date) AS latest_gap_days
FROM g GROUP BY pax_id HAVING count(*) >= 2
