WITH c AS (
  SELECT date, world_name, class,
         count(*) FILTER (WHERE character_level >= 290) AS Tallahart,
         count(*) FILTER (WHERE character_level >= 285 AND character_level < 290) AS Carcion,
         count(*) FILTER (WHERE character_level >= 280 AND character_level < 285) AS Arteria,
         count(*) FILTER (WHERE character_level >= 275 AND character_level < 280) AS Dowonkyung
  FROM snapshot GROUP BY date, world_name, class
)
SELECT strftime(date, '%Y-%m-%d') || '-' || class AS key_value, Tallahart, Carcion, Arteria, Dowonkyung,
       Tallahart + Carcion + Arteria + Dowonkyung AS sum,
       CAST(rank() OVER (PARTITION BY date, world_name ORDER BY Tallahart + Carcion + Arteria + Dowonkyung DESC) AS INTEGER) AS rank,
       date, world_name, class
FROM c
