WITH done AS (
  SELECT DISTINCT f.target_date, f.world_name, f.page_no
  FROM page_fetches f JOIN rank_pages p ON p.fetch_id = f.request_id WHERE p.ranking IS NOT NULL
), pages AS (
  SELECT target_date, world_name, page_no, count(*) AS attempts,
         arg_max(http_status, (requested_at, request_id)) AS last_status, max(requested_at) AS last_requested_at
  FROM page_fetches GROUP BY ALL
)
SELECT CAST(p.target_date AS DATE) AS target_date, p.world_name, p.page_no, p.attempts, p.last_status, p.last_requested_at
FROM pages p ANTI JOIN done d ON d.target_date = p.target_date AND d.world_name = p.world_name AND d.page_no = p.page_no
