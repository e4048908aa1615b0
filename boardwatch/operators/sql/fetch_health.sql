WITH r AS (
  SELECT *, count(*) OVER (PARTITION BY target_date, world_name ORDER BY elapsed_ms RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
         count(*) OVER (PARTITION BY target_date, world_name) AS n,
         count(*) OVER (PARTITION BY target_date, world_name, page_no) AS page_requests
  FROM page_fetches
)
SELECT CAST(target_date AS DATE) AS target_date, world_name, count(*) AS requests,
       count(*) FILTER (WHERE http_status = 200) AS ok,
       count(*) FILTER (WHERE http_status IS NOT NULL AND http_status <> 200) AS errors,
       count(*) FILTER (WHERE http_status IS NULL) AS timeouts,
       count(DISTINCT page_no) FILTER (WHERE page_requests > 1) AS retried_pages,
       CAST(min(elapsed_ms) FILTER (WHERE le * 100 >= n * 50) AS INTEGER) AS p50_ms,
       CAST(min(elapsed_ms) FILTER (WHERE le * 100 >= n * 95) AS INTEGER) AS p95_ms
FROM r GROUP BY target_date, world_name
