WITH gs AS (
  SELECT s.date, s.world_name, s.character_guildname, count(*) AS members,
         CAST(COALESCE(sum(g.increase_exp), 0) AS DECIMAL(38,0)) AS total_gain
  FROM snapshot s LEFT JOIN gains g ON g.date = s.date AND g.world_name = s.world_name AND g.character_name = s.character_name
  WHERE s.character_guildname IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY date, world_name ORDER BY total_gain DESC) AS INTEGER) AS guild_rank
FROM gs WHERE members >= 5
