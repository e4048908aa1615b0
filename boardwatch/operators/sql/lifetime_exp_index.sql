SELECT s.date, s.world_name, s.character_name, s.character_level, s.character_exp, l.base + s.character_exp AS lifetime_exp
FROM snapshot s JOIN lifetime l ON l.level = s.character_level
