SELECT date, world_name, character_level, count(*) AS characters,
       sum(count(*)) OVER (PARTITION BY date, world_name ORDER BY character_level DESC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
FROM snapshot GROUP BY date, world_name, character_level
