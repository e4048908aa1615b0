WITH m AS (
  SELECT t.date, t.world_name, t.character_name, t.ranking, y.ranking - t.ranking AS moved
  FROM snapshot t JOIN snapshot y ON y.world_name = t.world_name AND y.character_name = t.character_name AND y.date = t.date - 1
  WHERE t.ranking IS NOT NULL AND y.ranking IS NOT NULL
)
SELECT date, world_name, position, character_name, moved, ranking FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY date, world_name ORDER BY moved DESC, ranking, character_name) AS INTEGER) AS position
  FROM m WHERE moved > 0
) WHERE position <= 10
