WITH {current_reports}, {master_posts},
matches AS (
  SELECT report_id, pax_count, fng_count,
    regexp_extract_all(backblast, '(?i)(?:pax(?::\s|\s<|<@|:<|\s:)|_pax:)[^\n]*\n', 0)[1] AS m,
    regexp_extract_all(backblast, '(?i)(?:q(?::\s|\s<|<@|:<|\s:)|_q:)[^\n]*\n', 0)[1] AS l
  FROM current_reports WHERE backblast IS NOT NULL),
counts AS (SELECT report_id, count(DISTINCT pax_id) AS n FROM rostered GROUP BY report_id),
f AS (
  SELECT m.report_id, m.m IS NULL AS no_member_line, m.l IS NULL AS no_leader_line,
    coalesce(regexp_matches(m.m, '(?i)^(?:pax|q)(?:<@|\s<|:<)'), false)
      OR coalesce(regexp_matches(m.l, '(?i)^(?:pax|q)(?:<@|\s<|:<)'), false) AS lost_mention,
    coalesce(m.pax_count, 0) <> coalesce(c.n, 0) + coalesce(m.fng_count, 0) AS count_mismatch
  FROM matches m LEFT JOIN counts c USING (report_id))
SELECT * FROM f WHERE no_member_line OR no_leader_line OR lost_mention OR count_mismatch
