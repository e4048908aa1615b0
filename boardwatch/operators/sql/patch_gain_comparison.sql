WITH known AS (
  SELECT date, class, increase_exp FROM gains WHERE increase_exp IS NOT NULL
), days AS (
  SELECT CAST(unnest(generate_series((SELECT min(date) + 7 FROM known), (SELECT max(date) - 6 FROM known), INTERVAL 1 DAY)) AS DATE) AS day
), spans AS (
  SELECT d.day, k.class, count(*) FILTER (WHERE k.date < d.day) AS before_rows, count(*) FILTER (WHERE k.date >= d.day) AS after_rows,
         avg(k.increase_exp) FILTER (WHERE k.date < d.day) AS before_avg, avg(k.increase_exp) FILTER (WHERE k.date >= d.day) AS after_avg
  FROM days d JOIN known k ON k.date BETWEEN d.day - 7 AND d.day + 6 GROUP BY d.day, k.class
)
SELECT day AS date, class, before_rows, after_rows, before_avg, after_avg, after_avg / NULLIF(before_avg, 0) AS ratio
FROM spans WHERE before_rows > 0 AND after_rows > 0
