SELECT date, world_name, character_name, class, character_level, increase_exp
FROM gains WHERE increase_exp >= 500000000000
