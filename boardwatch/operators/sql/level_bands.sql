SELECT date, world_name, character_name, class, character_level,
       CASE WHEN character_level >= 290 THEN 'Tallahart' WHEN character_level >= 285 THEN 'Carcion'
            WHEN character_level >= 280 THEN 'Arteria' WHEN character_level >= 275 THEN 'Dowonkyung'
            ELSE CAST(character_level AS VARCHAR) END AS status,
       strftime(date, '%Y-%m-%d') || '-' || class AS key
FROM snapshot
