WITH {current_reports}, {master_posts},
s AS (SELECT session_id, min(week_monday) AS week_monday, min(date) AS date, max(pax_count) AS pax_count
      FROM master_posts WHERE qsource_flag GROUP BY session_id),
w AS (SELECT week_monday, min(date) AS first_date, sum(pax_count)::BIGINT AS pax_count FROM s GROUP BY week_monday)
SELECT first_date, pax_count FROM w WHERE first_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
