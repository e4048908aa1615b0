WITH b AS (SELECT min(date) AS lo, max(date) AS hi FROM snapshot),
w AS (SELECT DISTINCT world_name FROM snapshot),
cells AS (SELECT w.world_name, CAST(d AS DATE) AS date FROM w, b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) t(d))
SELECT world_name, date FROM cells
EXCEPT
SELECT world_name, date FROM snapshot
