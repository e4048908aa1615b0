SELECT date, world_name,
       CASE WHEN prev_level >= 290 THEN 'Tallahart' WHEN prev_level >= 285 THEN 'Carcion'
            WHEN prev_level >= 280 THEN 'Arteria' WHEN prev_level >= 275 THEN 'Dowonkyung' ELSE 'below' END AS from_band,
       CASE WHEN character_level >= 290 THEN 'Tallahart' WHEN character_level >= 285 THEN 'Carcion'
            WHEN character_level >= 280 THEN 'Arteria' WHEN character_level >= 275 THEN 'Dowonkyung' ELSE 'below' END AS to_band,
       count(*) AS pairs
FROM pairs GROUP BY ALL
