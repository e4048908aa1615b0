WITH c AS (SELECT date, world_name, class, count(*) AS characters FROM snapshot GROUP BY ALL),
w AS (SELECT DISTINCT date, world_name FROM snapshot)
SELECT c.date, c.world_name, c.class, c.characters,
       CASE WHEN w.date IS NULL THEN NULL ELSE COALESCE(p.characters, 0) END AS prev_characters,
       c.characters - CASE WHEN w.date IS NULL THEN NULL ELSE COALESCE(p.characters, 0) END AS change
FROM c LEFT JOIN c p ON p.date = c.date - 1 AND p.world_name = c.world_name AND p.class IS NOT DISTINCT FROM c.class
LEFT JOIN w ON w.date = c.date - 1 AND w.world_name = c.world_name
