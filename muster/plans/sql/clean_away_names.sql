SELECT pax,
       nullif(rtrim(regexp_extract(pax, '^([^(]*)', 1), ' '), '') AS pax_clean
FROM (SELECT DISTINCT pax FROM name_attendance WHERE pax IS NOT NULL)
