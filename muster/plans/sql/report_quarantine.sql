WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY ingested_at DESC) AS rn
    FROM backblasts WHERE report_id IS NOT NULL) WHERE rn = 1)
SELECT report_id,
       CASE WHEN NOT coalesce(date BETWEEN DATE '2019-01-01' AND DATE '2023-12-31', false) THEN 'bad_date'
            WHEN ao IS NULL THEN 'no_site'
            WHEN backblast IS NULL THEN 'no_text' END AS reason,
       date, ingested_at
FROM latest
WHERE NOT coalesce(date BETWEEN DATE '2019-01-01' AND DATE '2023-12-31', false)
   OR ao IS NULL OR backblast IS NULL
