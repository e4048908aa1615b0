WITH f AS (
  SELECT date, world_name, character_name, character_level,
         CASE WHEN need_day_level_up = 'Congratulation!' THEN 1
              WHEN regexp_matches(need_day_level_up, '^-?[0-9]+\.0$') THEN CAST(regexp_extract(need_day_level_up, '^(-?[0-9]+)\.0$', 1) AS BIGINT) END AS predicted_days
  FROM forecast
), k AS (SELECT * FROM f WHERE predicted_days >= 1)
SELECT k.date, k.world_name, k.character_name, k.predicted_days, CAST(k.date + CAST(k.predicted_days AS INTEGER) AS DATE) AS predicted_date,
       a.actual_date, CAST(a.actual_date - (k.date + CAST(k.predicted_days AS INTEGER)) AS INTEGER) AS error_days
FROM k LEFT JOIN LATERAL (
  SELECT min(s.date) AS actual_date FROM snapshot s
  JOIN snapshot n ON n.world_name = k.world_name AND n.character_name = k.character_name AND n.date = k.date
  WHERE s.world_name = k.world_name AND s.character_name = k.character_name AND s.date > k.date AND s.character_level > n.character_level
) a ON true
