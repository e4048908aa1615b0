SELECT date, world_name, count(*) AS characters, min(character_level) AS min_level, max(character_level) AS max_level,
       avg(character_level) AS avg_level, count(*) FILTER (WHERE character_level = 300) AS at_top,
       count(*) FILTER (WHERE character_level >= 290) AS Tallahart,
       count(*) FILTER (WHERE character_level >= 285 AND character_level < 290) AS Carcion,
       count(*) FILTER (WHERE character_level >= 280 AND character_level < 285) AS Arteria,
       count(*) FILTER (WHERE character_level >= 275 AND character_level < 280) AS Dowonkyung,
       count(DISTINCT class) AS classes
FROM snapshot GROUP BY ALL
