SELECT t.date, t.world_name, t.character_name, y.ranking AS prev_ranking, t.ranking, y.ranking - t.ranking AS moved
FROM snapshot t JOIN snapshot y ON y.world_name = t.world_name AND y.character_name = t.character_name AND y.date = t.date - 1
WHERE t.ranking IS NOT NULL AND y.ranking IS NOT NULL
