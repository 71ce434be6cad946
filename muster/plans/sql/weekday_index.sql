WITH {current_reports}, {regional_sessions},
s AS (SELECT *, pax_count / nullif(avg(pax_count) OVER (PARTITION BY ao, week_monday), 0) AS adj FROM sess)
SELECT iso_dow, any_value(day_of_week) AS day_of_week, avg(pax_count) AS mean_heads, avg(adj) AS day_adj_pax
FROM s GROUP BY iso_dow HAVING iso_dow <= 6
