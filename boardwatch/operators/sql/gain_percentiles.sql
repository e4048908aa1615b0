WITH r AS (
  SELECT *, count(*) OVER (PARTITION BY date, world_name, class ORDER BY increase_exp RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
         count(*) OVER (PARTITION BY date, world_name, class) AS n
  FROM gains
)
SELECT date, world_name, class, count(*) AS n,
       min(increase_exp) FILTER (WHERE le * 100 >= n * 50) AS p50,
       min(increase_exp) FILTER (WHERE le * 100 >= n * 90) AS p90
FROM r GROUP BY date, world_name, class
