SELECT id, name, region,
       CASE WHEN name = 'ao-forge' THEN 'forge'
            WHEN starts_with(name, 'ao') THEN 'regular'
            WHEN name = 'rucking' THEN 'ruck'
            WHEN name = 'qsource' THEN 'study'
            WHEN name = 'blackops' THEN 'blackops'
            WHEN name IN ('1st-f', '2nd-f', '3rd-f') THEN 'excluded'
            ELSE 'other' END AS kind,
       is_archived
FROM channel_directory
