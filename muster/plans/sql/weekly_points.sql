WITH {current_reports}, {master_posts},
scored AS (SELECT DISTINCT pax_id, report_id, date, week_monday, points::BIGINT AS points
           FROM master_posts WHERE report_id IS NOT NULL AND regexp_full_match(points, '[0-9]{1,9}')),
weeks AS (SELECT pax_id, year(date)::INTEGER AS year, week_monday, sum(points)::BIGINT AS points FROM scored GROUP BY ALL)
SELECT w.*, (SELECT sum(e.points) FROM weeks e WHERE e.pax_id = w.pax_id AND e.year = w.year
             AND e.week_monday <= w.week_monday)::BIGINT AS year_points
FROM weeks w
