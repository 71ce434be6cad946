-- Shared step: master posts of award year 2022 with month starts.  Needs
-- the master_posts step before it.
yp AS (
  SELECT *, date_trunc('month', date)::DATE AS month_start, bd_flag AND ao_id IS NOT NULL AS std
  FROM master_posts WHERE date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'),
period_rows AS (
  SELECT pax_id, 'week' AS period, week_monday AS period_start, count(*) AS bd_sum,
         count(*) FILTER (WHERE q_flag) AS q_sum, count(DISTINCT ao_id) AS bd_ao_count,
         count(DISTINCT ao_id) FILTER (WHERE q_flag) AS q_ao_count,
         NULL::BIGINT AS forge_sum, NULL::BIGINT AS forge_count
  FROM yp WHERE std GROUP BY pax_id, week_monday
  UNION ALL
  SELECT pax_id, 'month', month_start, count(*), count(*) FILTER (WHERE q_flag), count(DISTINCT ao_id),
         count(DISTINCT ao_id) FILTER (WHERE q_flag), NULL, NULL
  FROM yp WHERE std GROUP BY pax_id, month_start
  UNION ALL
  SELECT pax_id, 'year', DATE '2022-01-01', count(*), count(*) FILTER (WHERE q_flag), count(DISTINCT ao_id),
         count(DISTINCT ao_id) FILTER (WHERE q_flag), count(*) FILTER (WHERE forge_flag),
         count(DISTINCT ao_id) FILTER (WHERE forge_flag)
  FROM yp WHERE std GROUP BY pax_id),
peaks AS (
  SELECT pax_id,
    max(bd_sum) FILTER (WHERE period = 'week') AS bd_sum_week_max,
    max(q_sum) FILTER (WHERE period = 'week') AS q_sum_week_max,
    max(bd_ao_count) FILTER (WHERE period = 'week') AS bd_ao_count_week_max,
    max(q_ao_count) FILTER (WHERE period = 'week') AS q_ao_count_week_max,
    max(bd_sum) FILTER (WHERE period = 'month') AS bd_sum_month_max,
    max(q_sum) FILTER (WHERE period = 'month') AS q_sum_month_max,
    max(bd_ao_count) FILTER (WHERE period = 'month') AS bd_ao_count_month_max,
    max(q_ao_count) FILTER (WHERE period = 'month') AS q_ao_count_month_max,
    sum(bd_ao_count - 1) FILTER (WHERE period = 'week') AS bd_ao_count_week_extra_year
  FROM period_rows GROUP BY pax_id),
weekly_any AS (
  SELECT pax_id, week_monday, count(*) FILTER (WHERE bd_flag) + count(*) FILTER (WHERE blackops_flag) AS v
  FROM yp GROUP BY ALL),
monthly_any AS (
  SELECT pax_id, month_start, count(*) FILTER (WHERE qsource_flag) AS qs, count(*) FILTER (WHERE blackops_flag) AS bo
  FROM yp GROUP BY ALL),
monthly_led AS (
  SELECT pax_id, month_start, count(DISTINCT ao_id) + max(CASE WHEN ao_id IS NULL THEN 1 ELSE 0 END) AS sites
  FROM yp WHERE q_flag AND bd_flag GROUP BY ALL),
site_posts AS (SELECT pax_id, ao_id, count(*) AS n FROM yp WHERE std GROUP BY ALL),
features AS (
  SELECT m.pax_id,
    coalesce(p.bd_sum_week_max, 0) AS bd_sum_week_max, coalesce(p.q_sum_week_max, 0) AS q_sum_week_max,
    coalesce(p.bd_ao_count_week_max, 0) AS bd_ao_count_week_max, coalesce(p.q_ao_count_week_max, 0) AS q_ao_count_week_max,
    coalesce(p.bd_sum_month_max, 0) AS bd_sum_month_max, coalesce(p.q_sum_month_max, 0) AS q_sum_month_max,
    coalesce(p.bd_ao_count_month_max, 0) AS bd_ao_count_month_max, coalesce(p.q_ao_count_month_max, 0) AS q_ao_count_month_max,
    coalesce(p.bd_ao_count_week_extra_year, 0) AS bd_ao_count_week_extra_year,
    (SELECT count(DISTINCT week_monday) FROM yp y WHERE y.pax_id = m.pax_id AND y.qsource_flag) AS qsource_week_count,
    (SELECT max(v) FROM weekly_any w WHERE w.pax_id = m.pax_id) AS bd_blackops_week_max,
    (SELECT max(qs) FROM monthly_any w WHERE w.pax_id = m.pax_id) AS qsource_sum_month_max,
    (SELECT max(bo) FROM monthly_any w WHERE w.pax_id = m.pax_id) AS blackops_sum_month_max,
    coalesce((SELECT max(sites) FROM monthly_led w WHERE w.pax_id = m.pax_id), 0) AS q_ao_month_max,
    m.bd_sum_year, m.q_sum_year, m.forge_sum_year, m.bd_ao_count_year, m.q_ao_count_year, m.forge_count,
    m.qsource_sum_year, m.blackops_sum_year, m.bd_sum_year + m.blackops_sum_year AS bd_blackops_sum_year,
    coalesce((SELECT max(n) FROM site_posts s WHERE s.pax_id = m.pax_id), 0) AS bd_sum_ao_max
  FROM (SELECT pax_id,
          count(*) FILTER (WHERE std) AS bd_sum_year, count(*) FILTER (WHERE std AND q_flag) AS q_sum_year,
          count(*) FILTER (WHERE std AND forge_flag) AS forge_sum_year,
          count(DISTINCT ao_id) FILTER (WHERE std) AS bd_ao_count_year,
          count(DISTINCT ao_id) FILTER (WHERE std AND q_flag) AS q_ao_count_year,
          count(DISTINCT ao_id) FILTER (WHERE std AND forge_flag) AS forge_count,
          count(*) FILTER (WHERE qsource_flag) AS qsource_sum_year,
          count(*) FILTER (WHERE blackops_flag) AS blackops_sum_year
        FROM yp GROUP BY pax_id) m
  LEFT JOIN peaks p USING (pax_id)),
long_features AS (UNPIVOT features ON COLUMNS(* EXCLUDE (pax_id)) INTO NAME metric VALUE value),
threshold AS (
  SELECT DISTINCT f.pax_id, c.code FROM long_features f JOIN achievement_catalog c ON c.metric = f.metric
  WHERE c.metric IS NOT NULL AND f.value >= c.threshold),
manual AS (
  SELECT DISTINCT pax_id, achievement AS code FROM yp WHERE report_id IS NOT NULL AND achievement IS NOT NULL),
earned AS (SELECT * FROM threshold UNION SELECT * FROM manual),
pending AS (
  SELECT e.pax_id, e.code, c.position FROM earned e JOIN achievement_catalog c USING (code)
  WHERE NOT EXISTS (SELECT 1 FROM award_ledger l WHERE l.pax_id = e.pax_id AND l.code = e.code AND l.year = 2022)),
ordinals AS (
  SELECT p.pax_id, p.code,
         (coalesce((SELECT count(DISTINCT code) FROM award_ledger l WHERE l.pax_id = p.pax_id AND l.year = 2022), 0)
          + row_number() OVER (PARTITION BY p.pax_id ORDER BY p.position, p.code))::INTEGER AS ordinal
  FROM pending p)
