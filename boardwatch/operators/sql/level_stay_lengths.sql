WITH ups AS (
  SELECT world_name, character_name, date, character_level AS to_level FROM pairs WHERE level_up_amount > 0
), starts AS (
  SELECT world_name, character_name, to_level AS level, min(date) AS start FROM ups GROUP BY ALL
), stays AS (
  SELECT s.*, (SELECT min(u.date) FROM ups u WHERE u.world_name = s.world_name AND u.character_name = s.character_name
               AND u.to_level > s.level AND u.date > s.start) AS stop,
         (SELECT max(x.date) FROM snapshot x WHERE x.world_name = s.world_name AND x.character_name = s.character_name) AS last
  FROM starts s
), lengths AS (
  SELECT level, CAST(COALESCE(stop, last) - start AS INTEGER) AS days, stop IS NOT NULL AS ended FROM stays
), risk AS (
  SELECT level, days, (SELECT count(*) FROM lengths o WHERE o.level = l.level AND o.days >= l.days) AS at_risk, count(*) AS levelled
  FROM lengths l WHERE ended GROUP BY level, days
)
SELECT level, days, at_risk, levelled, product(1 - levelled / at_risk) OVER (PARTITION BY level ORDER BY days) AS still_there FROM risk
