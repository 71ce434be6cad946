WITH {current_reports}, {master_posts},
w AS (SELECT DISTINCT pax_id, week_monday FROM master_posts WHERE date <= DATE '2023-06-25'),
g AS (SELECT *, (week_monday - DATE '1970-01-05') // 7 - row_number() OVER (PARTITION BY pax_id ORDER BY week_monday) AS grp FROM w),
runs AS (SELECT pax_id, min(week_monday) AS s, max(week_monday) AS e, count(*) AS len FROM g GROUP BY pax_id, grp),
best AS (SELECT *, row_number() OVER (PARTITION BY pax_id ORDER BY len DESC, s ASC) AS rn FROM runs)
SELECT b.pax_id, b.len::INTEGER AS longest_weeks, b.s AS longest_start,
       coalesce((SELECT max(len) FROM runs r WHERE r.pax_id = b.pax_id
                 AND r.e IN (DATE '2023-06-19', DATE '2023-06-12')), 0)::INTEGER AS current_weeks
FROM best b WHERE rn = 1
