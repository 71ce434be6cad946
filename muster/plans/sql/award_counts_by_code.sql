SELECT l.year, l.code, c.name, count(DISTINCT l.pax_id) AS members, min(l.granted_at) AS first_granted
FROM award_ledger l LEFT JOIN achievement_catalog c ON c.code = l.code
GROUP BY l.year, l.code, c.name
