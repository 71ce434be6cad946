WITH {current_reports}, {master_posts}
SELECT pax, max(date) FILTER (WHERE q_flag) AS last_q_date,
       (DATE '2023-06-25' - max(date) FILTER (WHERE q_flag))::INTEGER AS days_since_last_q
FROM master_posts WHERE date <= DATE '2023-06-25' AND pax IS NOT NULL GROUP BY pax
