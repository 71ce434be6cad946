WITH {current_reports}, {master_posts},
now AS (SELECT * FROM master_posts WHERE year(date) = 2022),
sites AS (SELECT pax_id, ao FROM now WHERE ao IS NOT NULL GROUP BY pax_id, ao
          QUALIFY row_number() OVER (PARTITION BY pax_id ORDER BY count(*) DESC, ao) = 1),
earlier AS (SELECT pax_id, count(*) AS posts FROM master_posts WHERE year(date) = 2021 GROUP BY pax_id),
held AS (SELECT pax_id, count(DISTINCT code) AS awards FROM award_ledger
         WHERE year = 2022 AND code IN (SELECT code FROM achievement_catalog) GROUP BY pax_id)
SELECT n.pax_id, min(n.pax) AS pax, count(*) AS posts, count(*) FILTER (WHERE q_flag) AS leads,
       count(DISTINCT ao_id) AS sites, count(DISTINCT week_monday) AS weeks, any_value(s.ao) AS favourite_ao,
       coalesce(any_value(e.posts), 0) AS posts_before, coalesce(any_value(h.awards), 0) AS awards
FROM now n LEFT JOIN sites s USING (pax_id) LEFT JOIN earlier e USING (pax_id) LEFT JOIN held h USING (pax_id)
GROUP BY n.pax_id
