WITH {current_reports}, {regional_sessions},
d AS (SELECT date, week_monday, iso_dow, day_of_week, sum(pax_count) AS pax, sum(fng_count) AS fng FROM sess GROUP BY ALL),
r AS (SELECT *, pax / nullif(avg(pax) OVER (PARTITION BY week_monday), 0) - 1 AS pax_rel,
                fng / nullif(avg(fng) OVER (PARTITION BY week_monday), 0) - 1 AS fng_rel FROM d)
SELECT iso_dow, any_value(day_of_week) AS day_of_week, avg(pax_rel) AS day_pax_rel, avg(fng_rel) AS day_fng_rel
FROM r GROUP BY iso_dow HAVING iso_dow <= 6
