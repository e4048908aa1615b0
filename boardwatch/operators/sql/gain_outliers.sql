WITH r AS (
  SELECT *, count(*) OVER (PARTITION BY date, world_name, class ORDER BY increase_exp RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
         count(*) OVER (PARTITION BY date, world_name, class) AS n
  FROM gains
), m AS (
  SELECT date, world_name, class, min(increase_exp) FILTER (WHERE le * 2 >= n) AS med FROM r GROUP BY ALL
), d AS (
  SELECT g.*, m.med, abs(g.increase_exp - m.med) AS dev
  FROM gains g JOIN m ON m.date = g.date AND m.world_name = g.world_name AND m.class IS NOT DISTINCT FROM g.class
), dr AS (
  SELECT *, count(*) OVER (PARTITION BY date, world_name, class ORDER BY dev RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
         count(*) OVER (PARTITION BY date, world_name, class) AS n
  FROM d
), mad AS (
  SELECT date, world_name, class, min(dev) FILTER (WHERE le * 2 >= n) AS mad FROM dr GROUP BY ALL
)
SELECT d.date, d.world_name, d.character_name, d.class, d.increase_exp, (d.increase_exp - d.med) / (1.4826 * mad.mad) AS score
FROM d JOIN mad ON mad.date = d.date AND mad.world_name = d.world_name AND mad.class IS NOT DISTINCT FROM d.class
WHERE mad.mad > 0 AND abs((d.increase_exp - d.med) / (1.4826 * mad.mad)) > 5
