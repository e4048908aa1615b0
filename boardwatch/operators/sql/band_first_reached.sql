WITH b AS (
  SELECT world_name, character_name, date, character_level,
         CASE WHEN character_level >= 290 THEN 'Tallahart' WHEN character_level >= 285 THEN 'Carcion'
              WHEN character_level >= 280 THEN 'Arteria' WHEN character_level >= 275 THEN 'Dowonkyung' END AS band
  FROM snapshot
)
SELECT world_name, character_name, band, min(date) AS first_date, arg_min_null(character_level, date) AS level
FROM b WHERE band IS NOT NULL GROUP BY ALL
