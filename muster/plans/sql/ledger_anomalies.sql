WITH g AS (SELECT pax_id, year, code, count(*) AS ledger_rows FROM award_ledger GROUP BY ALL),
f AS (
  SELECT g.*, ledger_rows > 1 AS repeated,
         code NOT IN (SELECT code FROM achievement_catalog) AS not_in_catalog,
         pax_id NOT IN (SELECT id FROM member_directory) AS unknown_member
  FROM g)
SELECT * FROM f WHERE repeated OR not_in_catalog OR unknown_member
