WITH first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT report_id, region, date, ingested_at,
           row_number() OVER (PARTITION BY report_id ORDER BY ingested_at ASC) AS rn
    FROM backblasts WHERE report_id IS NOT NULL) WHERE rn = 1),
l AS (
  SELECT region, date_trunc('month', date)::DATE AS month,
         (epoch_us(ingested_at) - epoch_us(date::TIMESTAMP)) / 1e6 AS late_s
  FROM first WHERE date BETWEEN DATE '2019-01-01' AND DATE '2023-12-31')
SELECT region, month, count(*) AS reports,
       count(*) FILTER (WHERE late_s <= 86400) AS on_time,
       count(*) FILTER (WHERE late_s > 86400 AND late_s <= 7 * 86400) AS late,
       count(*) FILTER (WHERE late_s > 7 * 86400) AS very_late,
       floor(max(late_s) / 86400)::BIGINT AS max_late_days
FROM l GROUP BY ALL
