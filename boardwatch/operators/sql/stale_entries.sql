SELECT CAST(p.file_date AS DATE) AS file_date, p.world_name, CAST(u.date AS DATE) AS date,
       count(*) AS entries, count(DISTINCT p.fetch_id) AS pages
FROM rank_pages p, unnest(p.ranking) AS t(u)
WHERE p.ranking IS NOT NULL AND u.date IS NOT NULL AND u.date <> p.file_date
GROUP BY ALL
