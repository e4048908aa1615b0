WITH s AS (
  SELECT s.*, c.need_exp, c.level AS curve_level, y.character_level AS prev_level
  FROM snapshot s LEFT JOIN curve c ON c.level = s.character_level
  LEFT JOIN snapshot y ON y.world_name = s.world_name AND y.character_name = s.character_name AND y.date = s.date - 1
)
SELECT date, world_name, character_name, rule, character_level, character_exp FROM (
  SELECT *, 'exp_over_need' AS rule FROM s WHERE need_exp IS NOT NULL AND character_exp >= need_exp
  UNION ALL SELECT *, 'exp_at_top' FROM s WHERE character_level = 300 AND character_exp <> 0
  UNION ALL SELECT *, 'negative_exp' FROM s WHERE character_exp < 0
  UNION ALL SELECT *, 'off_curve' FROM s WHERE character_level IS NOT NULL AND curve_level IS NULL AND character_level <> 300
  UNION ALL SELECT *, 'level_drop' FROM s WHERE prev_level IS NOT NULL AND character_level < prev_level
)
