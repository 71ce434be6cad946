-- Shared step: newest version per report_id with a plausible session date.
current_reports AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY ingested_at DESC) AS rn
    FROM backblasts WHERE report_id IS NOT NULL)
  WHERE rn = 1 AND date BETWEEN DATE '2019-01-01' AND DATE '2023-12-31'
)
