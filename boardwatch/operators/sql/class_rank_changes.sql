WITH c AS (
  SELECT date, world_name, class,
         count(*) FILTER (WHERE character_level >= 275) AS s
  FROM snapshot GROUP BY ALL
), r AS (
  SELECT date, world_name, class, CAST(rank() OVER (PARTITION BY date, world_name ORDER BY s DESC) AS INTEGER) AS rank FROM c
)
SELECT r.date, r.world_name, r.class, r.rank, p.rank AS prev_rank, p.rank - r.rank AS rank_change
FROM r LEFT JOIN r p ON p.date = r.date - 1 AND p.world_name = r.world_name AND p.class IS NOT DISTINCT FROM r.class
