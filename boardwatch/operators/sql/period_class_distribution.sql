WITH c AS (
  SELECT date, world_name, class,
         NULLIF(count(*) FILTER (WHERE character_level >= 290), 0) AS Tallahart,
         NULLIF(count(*) FILTER (WHERE character_level >= 285 AND character_level < 290), 0) AS Carcion,
         NULLIF(count(*) FILTER (WHERE character_level >= 280 AND character_level < 285), 0) AS Arteria,
         NULLIF(count(*) FILTER (WHERE character_level >= 275 AND character_level < 280), 0) AS Dowonkyung
  FROM snapshot GROUP BY date, world_name, class
), d AS (
  SELECT CAST(date_trunc('week', date) AS DATE) AS period_start, *, Tallahart + Carcion + Arteria + Dowonkyung AS sum FROM c
)
SELECT period_start, strftime(date, '%Y-%m-%d') || '-' || class AS key_value, Tallahart, Carcion, Arteria, Dowonkyung, sum,
       CAST(rank() OVER (PARTITION BY period_start, world_name ORDER BY sum DESC NULLS LAST) AS INTEGER) AS rank,
       date, world_name, class
FROM d
