WITH days AS (SELECT DISTINCT date, world_name FROM snapshot)
SELECT t.date, t.world_name, t.character_name, 'new' AS change, t.character_level, t.class
FROM snapshot t JOIN days d ON d.world_name = t.world_name AND d.date = t.date - 1
WHERE NOT EXISTS (SELECT 1 FROM snapshot y WHERE y.world_name = t.world_name AND y.character_name = t.character_name AND y.date = t.date - 1)
UNION ALL
SELECT y.date + 1, y.world_name, y.character_name, 'departed', y.character_level, y.class
FROM snapshot y JOIN days d ON d.world_name = y.world_name AND d.date = y.date + 1
WHERE NOT EXISTS (SELECT 1 FROM snapshot t WHERE t.world_name = y.world_name AND t.character_name = y.character_name AND t.date = y.date + 1)
