SELECT date, world_name, character_name, count(*) AS copies,
       count(DISTINCT (date_text, ranking, character_name, world_name, class_name, sub_class_name, character_level,
                       character_exp, character_popularity, character_guildname)) = 1 AS identical,
       count(DISTINCT CASE WHEN source_kind = 'fetch' THEN 'fetch:' || fetch_id
                           ELSE 'file:' || file_name || '#' || page_index END) AS sources
FROM good_entries GROUP BY date, world_name, character_name HAVING count(*) >= 2
