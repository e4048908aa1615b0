WITH ok AS (SELECT DISTINCT world_name, file_date, page_no FROM rank_pages WHERE ranking IS NOT NULL)
SELECT CAST(e.file_date AS DATE) AS file_date, e.world_name,
       CASE WHEN e.error IS NULL THEN 'missing' ELSE e.error.name END AS error_name,
       count(*) AS pages, count(ok.page_no) AS recovered
FROM rank_pages e LEFT JOIN ok ON ok.world_name = e.world_name AND ok.file_date = e.file_date AND ok.page_no = e.page_no
WHERE e.ranking IS NULL
GROUP BY ALL
