SELECT CAST(source_date AS DATE) AS source_date,
       CASE WHEN date IS NULL THEN 'null_date' WHEN character_name IS NULL THEN 'null_name'
            WHEN world_name IS NULL THEN 'null_world' ELSE 'unreadable_date' END AS reason,
       count(*) AS entries
FROM raw_entries
WHERE TRY_CAST(date AS DATE) IS NULL OR character_name IS NULL OR world_name IS NULL
GROUP BY ALL
