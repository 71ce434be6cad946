WITH names AS (
  SELECT id, CASE WHEN display_name = '' THEN real_name ELSE display_name END AS pax
  FROM (SELECT id, profile.display_name AS display_name, real_name,
               row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn
        FROM member_directory) WHERE rn = 1)
SELECT pax, count(DISTINCT id) AS members, list_sort(list(DISTINCT id)) AS ids
FROM names WHERE pax IS NOT NULL
GROUP BY pax HAVING count(DISTINCT id) > 1
