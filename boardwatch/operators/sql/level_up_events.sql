SELECT date, world_name, character_name, prev_level AS from_level, character_level AS to_level, level_up_amount AS levels,
       CAST(date - lag(date) OVER (PARTITION BY world_name, character_name ORDER BY date) AS INTEGER) AS days_since_previous
FROM pairs WHERE level_up_amount > 0
