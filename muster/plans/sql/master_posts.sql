-- Shared step: the master posts (reported and back-filled, named, with
-- hand-corrected leader flags).  Needs the current_reports step before it.
resolved AS (
  SELECT r.*, c.id AS ao_id
  FROM current_reports r LEFT JOIN channel_directory c ON c.region = r.region AND c.name = r.ao),
parsed AS (
  SELECT *,
    regexp_extract_all(backblast, '(?i)(?:pax(?::\s|\s<|<@|:<|\s:)|_pax:)([^\n]*)\n', 1)[1] AS pax_line,
    regexp_extract_all(backblast, '(?i)(?:q(?::\s|\s<|<@|:<|\s:)|_q:)([^\n]*)\n', 1)[1] AS q_line,
    split_part(backblast, chr(10), 1) AS title,
    nullif(regexp_replace(regexp_extract_all(backblast, '(?i)achievement:([^\n]*)\n', 1)[1],
      '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS achievement,
    nullif(regexp_replace(regexp_extract_all(backblast, '(?i)points:([^\n]*)\n', 1)[1],
      '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS points
  FROM resolved),
flagged AS (
  SELECT *,
    coalesce(regexp_matches(title, '(?i)\b(?:pre-ruck|preruck)\b'), false) OR coalesce(ao = 'rucking', false) AS ruck_flag,
    coalesce(regexp_matches(title, '(?i)\b(?:qsource)\b|q[1-9]\.[1-9]'), false) OR coalesce(ao = 'qsource', false) AS qsource_flag,
    coalesce(regexp_matches(title, '(?i)\b(?:blackops)\b'), false) OR coalesce(ao = 'blackops', false) AS blackops_flag,
    coalesce(regexp_matches(title, '(?i)\b(?:forge)\b'), false) OR coalesce(ao = 'ao-forge', false) AS forge_flag
  FROM parsed),
rostered AS (
  SELECT *, unnest(list_distinct(regexp_extract_all(coalesce(pax_line, '') || coalesce(q_line, ''), '<@([^>\n]*)>', 1))) AS pax_id,
         regexp_extract_all(coalesce(q_line, ''), '<@([^>\n]*)>', 1) AS leaders
  FROM flagged),
reported AS (
  SELECT 'r:' || report_id::VARCHAR AS session_id, report_id, region, date, ao, ao_id, pax_count, fng_count,
         backblast, achievement, points, ruck_flag, qsource_flag, blackops_flag, forge_flag,
         NOT ruck_flag AND NOT qsource_flag AND NOT blackops_flag
           AND NOT coalesce(ao IN ('1st-f', '2nd-f', '3rd-f'), false) AS bd_flag,
         pax_id, list_contains(leaders, pax_id) AS q_flag
  FROM rostered),
log_days AS (SELECT ao_id, date, count(user_id) AS pax_count FROM attendance_log GROUP BY ALL),
missing AS (
  SELECT d.*, c.name AS ao
  FROM log_days d LEFT JOIN channel_directory c ON c.id = d.ao_id
  WHERE NOT EXISTS (SELECT 1 FROM resolved r WHERE r.ao_id = d.ao_id AND r.date = d.date)),
backfilled AS (
  SELECT 'a:' || l.ao_id || ':' || strftime(l.date, '%Y-%m-%d') AS session_id, NULL::BIGINT AS report_id,
         l.region, l.date, m.ao, l.ao_id, m.pax_count, 0::BIGINT AS fng_count,
         NULL::VARCHAR AS backblast, NULL::VARCHAR AS achievement, NULL::VARCHAR AS points,
         false AS ruck_flag, false AS qsource_flag, false AS blackops_flag, false AS forge_flag,
         NOT coalesce(m.ao IN ('1st-f', '2nd-f', '3rd-f'), false) AS bd_flag,
         l.user_id AS pax_id, coalesce(l.user_id = l.q_user_id, false) AS q_flag
  FROM attendance_log l JOIN missing m ON m.ao_id = l.ao_id AND m.date = l.date),
member_names AS (
  SELECT id, CASE WHEN display_name = '' THEN real_name ELSE display_name END AS pax
  FROM (SELECT id, profile.display_name AS display_name, real_name,
               row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn
        FROM member_directory) WHERE rn = 1),
named AS (
  SELECT p.*, n.pax
  FROM (SELECT * FROM reported UNION ALL BY NAME SELECT * FROM backfilled) p
  JOIN member_names n ON n.id = p.pax_id WHERE n.pax IS NOT NULL),
fixes AS (SELECT pax, date, bool_or(q_flag) AS fixed FROM q_overrides GROUP BY ALL),
master_posts AS (
  SELECT p.* REPLACE (coalesce(f.fixed, p.q_flag) AS q_flag),
         date_trunc('week', p.date)::DATE AS week_monday
  FROM named p LEFT JOIN fixes f ON f.pax = p.pax AND f.date = p.date)
