WITH {current_reports}, {master_posts}, {year_posts}
SELECT pax_id, bd_ao_count_week_extra_year FROM peaks
