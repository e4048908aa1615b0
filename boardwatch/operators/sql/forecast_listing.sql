SELECT date, world_name, row_number() OVER (PARTITION BY date, world_name
         ORDER BY character_level DESC, need_day_level_up ASC NULLS FIRST, character_name ASC) AS position,
       character_name, class, character_level, need_exp_level_up, increase_exp, need_day_level_up
FROM forecast
