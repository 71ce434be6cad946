WITH {current_reports}, {master_posts}, {year_posts}
SELECT pax_id, code, ordinal FROM ordinals
