WITH p AS (
  SELECT world_name, CAST(file_date AS DATE) AS d, ranking AS rk FROM rank_pages
  UNION ALL
  SELECT regexp_extract(file_name, '^ranking_(?:\d{4}-\d{2}-\d{2}_)+(.+)_\d+\.json$', 1), CAST(source_dates[1] AS DATE), rk FROM file_pages
)
SELECT CAST(date_trunc('week', d) AS DATE) AS period_start, world_name, count(*) AS pages,
       CAST(COALESCE(sum(COALESCE(len(rk), 0)), 0) AS BIGINT) AS entries, count(*) FILTER (WHERE rk IS NULL) AS error_pages
FROM p GROUP BY ALL
