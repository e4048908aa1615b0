SELECT date, world_name, class, position, character_name, increase_exp, character_level FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY date, world_name, class ORDER BY increase_exp DESC, character_name) AS INTEGER) AS position
  FROM gains
) WHERE position <= 3
