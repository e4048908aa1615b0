SELECT date, world_name, class, count(*) AS characters, count(*) FILTER (WHERE level_up_amount > 0) AS levelled_up,
       (count(*) FILTER (WHERE level_up_amount > 0)) / count(*) AS level_up_rate
FROM pairs GROUP BY ALL
