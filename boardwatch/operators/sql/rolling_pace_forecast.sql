WITH p AS (
  SELECT g.date, g.world_name, g.character_name,
         CAST(count(*) OVER w AS INTEGER) AS days_used, avg(g.increase_exp) OVER w AS pace
  FROM gains g
  WINDOW w AS (PARTITION BY world_name, character_name ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
)
SELECT f.date, f.world_name, f.character_name, f.need_exp_level_up, p.days_used, p.pace,
       CASE WHEN p.pace = 0 THEN 'we need you T^T'
            WHEN p.pace >= f.need_exp_level_up THEN 'Congratulation!'
            ELSE CAST(CAST(round(f.need_exp_level_up / p.pace) AS BIGINT) AS VARCHAR) || '.0' END AS need_day_level_up
FROM forecast f JOIN p ON p.date = f.date AND p.world_name = f.world_name AND p.character_name = f.character_name
