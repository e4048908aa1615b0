WITH a AS (
  SELECT world_name, character_name, date, character_level,
         date - CAST(row_number() OVER (PARTITION BY world_name, character_name ORDER BY date) AS INTEGER) AS island
  FROM gains WHERE increase_exp = 0
)
SELECT world_name, character_name, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days,
       arg_max_null(character_level, date) AS level
FROM a GROUP BY world_name, character_name, island HAVING count(*) >= 3
