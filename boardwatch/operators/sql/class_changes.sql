WITH t AS (
  SELECT world_name, character_name, date, sub_class_name AS class,
         lag(sub_class_name) OVER (PARTITION BY world_name, character_name ORDER BY date) AS prev,
         row_number() OVER (PARTITION BY world_name, character_name ORDER BY date) AS n
  FROM snapshot WHERE class_name IN ('전사', '도적', '궁수', '마법사', '해적')
)
SELECT world_name, character_name, count(*) AS days, arg_min_null(class, date) AS first_class,
       arg_max_null(class, date) AS last_class,
       count(*) FILTER (WHERE n > 1 AND class IS DISTINCT FROM prev) AS changes
FROM t GROUP BY ALL
