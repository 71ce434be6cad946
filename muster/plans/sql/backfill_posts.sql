WITH {current_reports}, {master_posts}
SELECT session_id, ao_id, date, ao, pax_id, q_flag, pax_count, fng_count, bd_flag FROM backfilled
