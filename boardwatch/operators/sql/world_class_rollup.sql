SELECT date,
       CASE grouping(world_name, class) WHEN 0 THEN 'world_class' WHEN 1 THEN 'world' WHEN 2 THEN 'class' ELSE 'all' END AS level_of_detail,
       world_name, class, count(*) AS characters
FROM snapshot GROUP BY GROUPING SETS ((date, world_name, class), (date, world_name), (date, class), (date))
