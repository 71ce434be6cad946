SELECT 'multi_site' AS issue, region, ao, user_id FROM site_leaders
WHERE user_id IN (SELECT user_id FROM site_leaders GROUP BY user_id HAVING count(*) > 1)
UNION ALL
SELECT 'no_channel', s.region, s.ao, s.user_id FROM site_leaders s
WHERE NOT EXISTS (SELECT 1 FROM channel_directory c WHERE c.region = s.region AND c.name = s.ao)
UNION ALL
SELECT 'no_leader', c.region, c.name, NULL FROM channel_directory c
WHERE starts_with(c.name, 'ao')
  AND NOT EXISTS (SELECT 1 FROM site_leaders s WHERE s.region = c.region AND s.ao = c.name)
