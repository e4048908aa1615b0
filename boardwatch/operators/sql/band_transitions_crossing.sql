SELECT class, date, world_name,
       CASE WHEN prev_level < 290 AND character_level >= 290 THEN 'go Tallahart!'
            WHEN prev_level < 285 AND character_level >= 285 THEN 'go Carcion!'
            WHEN prev_level < 280 AND character_level >= 280 THEN 'go Arteria!'
            ELSE 'stay here' END AS status_change,
       count(*) AS count
FROM pairs GROUP BY ALL
