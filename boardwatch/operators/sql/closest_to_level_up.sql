SELECT date, world_name, position, character_name, class, character_level, need_exp_level_up, increase_exp, need_day_level_up
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY date, world_name ORDER BY need_exp_level_up, character_name) AS INTEGER) AS position FROM forecast)
WHERE position <= 10
