WITH {current_reports}
SELECT date_trunc('week', date)::DATE AS week_monday, min(date) AS first_date,
       sum(pax_count)::BIGINT AS pax_count, sum(fng_count)::BIGINT AS fng_count, count(*) AS sessions
FROM current_reports
WHERE region = (SELECT region FROM current_reports WHERE starts_with(ao, 'ao')
                 GROUP BY region ORDER BY count(DISTINCT ao) DESC, region LIMIT 1) AND starts_with(ao, 'ao')
GROUP BY ALL
