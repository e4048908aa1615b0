WITH v AS (
  SELECT date, world_name, ranking, count(*) AS n,
         max((character_level, character_exp)) AS hi, min((character_level, character_exp)) AS lo
  FROM snapshot WHERE ranking IS NOT NULL GROUP BY ALL
), w AS (
  SELECT *, lag(lo) OVER (PARTITION BY date, world_name ORDER BY ranking) AS prev_lo FROM v
), per AS (
  SELECT date, world_name, count(*) FILTER (WHERE n >= 2) AS repeated_rankings,
         count(*) FILTER (WHERE prev_lo IS NOT NULL AND hi > prev_lo) AS inversions
  FROM w GROUP BY ALL
), t AS (
  SELECT date, world_name, count(*) AS rows, count(*) FILTER (WHERE ranking IS NULL) AS null_rankings FROM snapshot GROUP BY ALL
)
SELECT t.date, t.world_name, t.rows, t.null_rankings, COALESCE(per.repeated_rankings, 0) AS repeated_rankings,
       COALESCE(per.inversions, 0) AS inversions
FROM t LEFT JOIN per ON per.date = t.date AND per.world_name = t.world_name
