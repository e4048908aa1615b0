WITH p AS (
  SELECT g.date, g.world_name, g.character_name, count(*) OVER w AS days_used, sum(g.increase_exp) OVER w AS total
  FROM gains g
  WINDOW w AS (PARTITION BY world_name, character_name ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
), r AS (
  SELECT f.date, f.world_name, f.character_name, f.character_level, p.days_used, p.total,
         CASE WHEN f.character_level >= 290 THEN 0
              ELSE (SELECT base FROM lifetime WHERE level = 290) - l.base - s.character_exp END AS remaining
  FROM forecast f JOIN p ON p.date = f.date AND p.world_name = f.world_name AND p.character_name = f.character_name
  JOIN snapshot s ON s.date = f.date AND s.world_name = f.world_name AND s.character_name = f.character_name
  LEFT JOIN lifetime l ON l.level = f.character_level
)
SELECT date, world_name, character_name, character_level, CAST(remaining AS BIGINT) AS remaining,
       CAST(CASE WHEN remaining <= 0 THEN 0
                 WHEN total > 0 THEN ceil(CAST(remaining AS HUGEINT) * days_used / CAST(total AS HUGEINT)) END AS BIGINT) AS eta_days
FROM r
