WITH a AS (
  SELECT world_name, character_name, date, date - CAST(row_number() OVER (PARTITION BY world_name, character_name ORDER BY date) AS INTEGER) AS island
  FROM gains WHERE increase_exp > 0
), runs AS (
  SELECT world_name, character_name, max(date) AS end_date, count(*) AS days FROM a GROUP BY world_name, character_name, island
), best AS (
  SELECT world_name, character_name, arg_max(days, (days, end_date)) AS longest_streak, arg_max(end_date, (days, end_date)) AS longest_end
  FROM runs GROUP BY ALL
), c AS (
  SELECT world_name, character_name, count(*) FILTER (WHERE increase_exp > 0) AS active_days, max(date) AS last FROM gains GROUP BY ALL
)
SELECT c.world_name, c.character_name, c.active_days, CAST(COALESCE(best.longest_streak, 0) AS INTEGER) AS longest_streak,
       best.longest_end, CAST(COALESCE(r.days, 0) AS INTEGER) AS current_streak
FROM c LEFT JOIN best ON best.world_name = c.world_name AND best.character_name = c.character_name
LEFT JOIN runs r ON r.world_name = c.world_name AND r.character_name = c.character_name AND r.end_date = c.last
