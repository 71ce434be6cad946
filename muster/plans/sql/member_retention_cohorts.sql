WITH {current_reports}, {master_posts},
firsts AS (SELECT pax_id, date_trunc('month', min(date))::DATE AS cohort_month FROM master_posts GROUP BY pax_id),
sizes AS (SELECT cohort_month, count(*) AS members FROM firsts GROUP BY cohort_month)
SELECT cohort_month, datediff('month', cohort_month, p.date)::INTEGER AS months_since, any_value(members) AS members,
       count(DISTINCT p.pax_id) AS active, count(DISTINCT p.pax_id) / any_value(members) AS retention
FROM master_posts p JOIN firsts USING (pax_id) JOIN sizes USING (cohort_month)
GROUP BY 1, 2
