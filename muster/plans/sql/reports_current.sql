WITH {current_reports}
SELECT report_id, region, date, ao, q, coq, pax_count, fngs, fng_count, backblast, ingested_at
FROM current_reports
