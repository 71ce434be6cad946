WITH {current_reports}
SELECT region, ao, date, q, coq, pax_count, fng_count, count(*) AS reports,
       list_sort(list(report_id)) AS report_ids
FROM current_reports
GROUP BY region, ao, date, q, coq, pax_count, fng_count
HAVING count(*) > 1
