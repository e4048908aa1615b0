WITH b AS (
  SELECT date, world_name, class,
         CASE WHEN character_level >= 290 THEN 'Tallahart' WHEN character_level >= 285 THEN 'Carcion'
              WHEN character_level >= 280 THEN 'Arteria' WHEN character_level >= 275 THEN 'Dowonkyung' END AS status
  FROM snapshot
), c AS (SELECT date, world_name, status, class, count(*) AS count FROM b WHERE status IS NOT NULL GROUP BY ALL)
SELECT *, count / sum(count) OVER (PARTITION BY date, world_name, status) AS share FROM c
