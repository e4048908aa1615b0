WITH trace AS (
  SELECT world_name, character_name, date, sub_class_name AS class FROM snapshot
  WHERE class_name IN ('전사', '도적', '궁수', '마법사', '해적') AND sub_class_name <> ''
), known AS (
  SELECT world_name, character_name, date, increase_exp FROM gains WHERE increase_exp IS NOT NULL
), steps AS (
  SELECT *, lag(class) OVER w AS from_class, lag(date) OVER w AS a FROM trace
  WINDOW w AS (PARTITION BY world_name, character_name ORDER BY date)
), changes AS (
  SELECT world_name, character_name, from_class, class AS to_class, a, date AS e FROM steps WHERE from_class <> class
), keepers AS (
  SELECT world_name, character_name, min(class) AS class FROM trace GROUP BY ALL HAVING count(DISTINCT class) = 1
), kept AS (
  SELECT k.class, g.date, g.increase_exp FROM keepers k JOIN known g USING (world_name, character_name)
), means AS (
  SELECT c.*,
    (SELECT avg(increase_exp) FROM known g WHERE g.world_name = c.world_name AND g.character_name = c.character_name AND g.date BETWEEN c.a - 6 AND c.a) AS before,
    (SELECT avg(increase_exp) FROM known g WHERE g.world_name = c.world_name AND g.character_name = c.character_name AND g.date BETWEEN c.e + 1 AND c.e + 7) AS after,
    (SELECT avg(increase_exp) FROM kept k WHERE k.class = c.from_class AND k.date BETWEEN c.a - 6 AND c.a) AS keeper_before,
    (SELECT avg(increase_exp) FROM kept k WHERE k.class = c.from_class AND k.date BETWEEN c.e + 1 AND c.e + 7) AS keeper_after
  FROM changes c
)
SELECT from_class, to_class, count(*) AS changes, avg(before) AS before_avg, avg(after) AS after_avg,
       avg((after - before) - (keeper_after - keeper_before)) AS effect
FROM means WHERE before + after + keeper_before + keeper_after IS NOT NULL GROUP BY ALL
