SELECT date, world_name, class, count(*) AS characters, count(*) FILTER (WHERE increase_exp = 0) AS idle,
       (count(*) FILTER (WHERE increase_exp = 0)) / count(*) AS churn_rate
FROM gains GROUP BY ALL
