SELECT date, world_name, character_name, increase_exp,
       rank() OVER (PARTITION BY date ORDER BY increase_exp DESC) AS global_rank,
       CASE WHEN count(*) OVER (PARTITION BY date) <= 1 THEN 0.0
            ELSE (rank() OVER (PARTITION BY date ORDER BY increase_exp DESC) - 1) / (count(*) OVER (PARTITION BY date) - 1) END AS percent_rank
FROM gains
