WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY ingested_at DESC) AS rn
    FROM backblasts WHERE report_id IS NOT NULL) WHERE rn = 1)
SELECT region, true AS ao_level, ao, min(date) AS first_date, max(date) AS last_date, count(*) AS reports
FROM latest GROUP BY region, ao
UNION ALL
SELECT region, false, NULL, min(date), max(date), count(*) FROM latest GROUP BY region
