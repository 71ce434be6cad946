SELECT id,
       CASE WHEN display_name = '' THEN real_name ELSE display_name END AS pax,
       display_name, real_name, is_bot, deleted
FROM (
  SELECT id, profile.display_name AS display_name, real_name, is_bot, deleted,
         row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn
  FROM member_directory)
WHERE rn = 1
