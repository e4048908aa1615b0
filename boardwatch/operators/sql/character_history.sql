WITH days AS (
  SELECT world_name, character_name, date, class, character_guildname,
         CASE WHEN character_level >= 290 THEN 'Tallahart' WHEN character_level >= 285 THEN 'Carcion'
              WHEN character_level >= 280 THEN 'Arteria' WHEN character_level >= 275 THEN 'Dowonkyung'
              ELSE CAST(character_level AS VARCHAR) END AS status
  FROM snapshot
), marked AS (
  SELECT *, lag(date) OVER w IS NULL OR class IS DISTINCT FROM lag(class) OVER w OR status IS DISTINCT FROM lag(status) OVER w
            OR character_guildname IS DISTINCT FROM lag(character_guildname) OVER w AS begins
  FROM days WINDOW w AS (PARTITION BY world_name, character_name ORDER BY date)
), numbered AS (
  SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY world_name, character_name ORDER BY date) AS period FROM marked
), periods AS (
  SELECT world_name, character_name, min(date) AS valid_from, any_value(class) AS class, any_value(status) AS status,
         any_value(character_guildname) AS character_guildname, count(*) AS days_seen
  FROM numbered GROUP BY world_name, character_name, period
)
SELECT world_name, character_name, valid_from,
       CAST(lead(valid_from) OVER (PARTITION BY world_name, character_name ORDER BY valid_from) - 1 AS DATE) AS valid_to,
       class, status, character_guildname, days_seen
FROM periods
