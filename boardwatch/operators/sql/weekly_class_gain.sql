SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, world_name, class, count(*) AS gain_rows,
       CAST(sum(increase_exp) AS DECIMAL(38,0)) AS total_gain,
       count(DISTINCT character_name) FILTER (WHERE increase_exp > 0) AS active_characters
FROM gains GROUP BY ALL
