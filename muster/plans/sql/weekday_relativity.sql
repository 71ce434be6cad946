WITH {current_reports}, {regional_sessions},
s AS (SELECT *,
        pax_count / nullif(avg(pax_count) OVER (PARTITION BY week_monday), 0) - 1 AS rel_actual,
        pax_count / nullif(avg(pax_count) OVER (PARTITION BY ao, week_monday), 0) - 1 AS rel_adj
      FROM sess)
SELECT iso_dow, any_value(day_of_week) AS day_of_week, avg(rel_actual) AS day_rel_actual, avg(rel_adj) AS day_rel_adj
FROM s GROUP BY iso_dow HAVING iso_dow <= 6
