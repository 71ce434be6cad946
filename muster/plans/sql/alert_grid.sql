-- Shared step: spine, report week, member x spine-week grid with rolling
-- sums, last lead and home site, all for as_of 2023-06-25.  Needs the
-- master_posts step before it.
spine AS (
  SELECT week_monday, min(date) AS first_date,
         (row_number() OVER (ORDER BY week_monday) - 1) AS idx
  FROM master_posts WHERE date <= DATE '2023-06-25' GROUP BY week_monday),
report_wk AS (
  SELECT week_monday, first_date, idx FROM spine WHERE first_date < DATE '2023-06-25'
  ORDER BY week_monday DESC LIMIT 1),
member_wk AS (
  SELECT pax, week_monday, count(*) AS n FROM master_posts
  WHERE date <= DATE '2023-06-25' AND pax IS NOT NULL GROUP BY ALL),
grid AS (
  SELECT m.pax, s.week_monday, s.idx, coalesce(w.n, 0) AS post_count
  FROM (SELECT DISTINCT pax FROM member_wk) m CROSS JOIN spine s
  LEFT JOIN member_wk w ON w.pax = m.pax AND w.week_monday = s.week_monday),
rolled AS (
  SELECT *, sum(post_count) OVER (PARTITION BY pax ORDER BY idx ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS rolling_2,
            sum(post_count) OVER (PARTITION BY pax ORDER BY idx ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS rolling_4
  FROM grid),
at_report AS (SELECT r.* FROM rolled r JOIN report_wk w ON w.week_monday = r.week_monday),
leads AS (
  SELECT pax, max(date) FILTER (WHERE q_flag) AS last_q_date,
         (DATE '2023-06-25' - max(date) FILTER (WHERE q_flag))::INTEGER AS days_since_last_q
  FROM master_posts WHERE date <= DATE '2023-06-25' AND pax IS NOT NULL GROUP BY pax),
home_counts AS (
  SELECT pax, ao, count(*) AS posts FROM master_posts
  WHERE date > DATE '2023-06-25' - INTERVAL 56 DAY AND date <= DATE '2023-06-25' AND starts_with(ao, 'ao')
  GROUP BY pax, ao),
home_top AS (SELECT pax, ao, row_number() OVER (PARTITION BY pax ORDER BY posts DESC, ao ASC) AS rn FROM home_counts),
home AS (
  SELECT m.pax, coalesce(t.ao, 'unknown') AS home_ao
  FROM (SELECT DISTINCT pax FROM master_posts WHERE pax IS NOT NULL) m
  LEFT JOIN home_top t ON t.pax = m.pax AND t.rn = 1),
lapsed AS (
  SELECT a.pax, coalesce(h.home_ao, 'unknown') AS home_ao FROM at_report a LEFT JOIN home h USING (pax)
  WHERE a.rolling_2 = 0 AND a.rolling_4 > 0),
overdue AS (
  SELECT a.pax, coalesce(h.home_ao, 'unknown') AS home_ao, l.days_since_last_q
  FROM at_report a LEFT JOIN leads l USING (pax) LEFT JOIN home h USING (pax)
  WHERE a.rolling_2 > 0 AND (l.days_since_last_q > 28 OR (l.last_q_date IS NULL AND a.rolling_2 > 4))),
alert_lines AS (
  SELECT s.user_id AS recipient, min(s.site_q) AS site_q, x.pax, x.kind, max(x.days_since_last_q) AS days_since_last_q
  FROM (SELECT pax, home_ao, 'lapsed' AS kind, NULL::INTEGER AS days_since_last_q FROM lapsed
        UNION ALL SELECT pax, home_ao, 'overdue', days_since_last_q FROM overdue) x
  JOIN site_leaders s ON s.ao = x.home_ao
  WHERE x.home_ao <> 'unknown'
  GROUP BY s.user_id, x.pax, x.kind)
