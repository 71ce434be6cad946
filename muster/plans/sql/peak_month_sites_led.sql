WITH {current_reports}, {master_posts}, {year_posts}
SELECT pax_id, max(sites) AS q_ao_month_max FROM monthly_led GROUP BY pax_id
