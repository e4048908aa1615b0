SELECT 'fetch:' || CAST(fetch_id AS VARCHAR) AS source, 0 AS page_index,
       CAST(COALESCE(len(ranking), 0) AS INTEGER) AS n_entries, ranking IS NOT NULL AS has_ranking
FROM rank_pages
UNION ALL
SELECT 'file:' || file_name, page_index, CAST(COALESCE(len(rk), 0) AS INTEGER), rk IS NOT NULL
FROM file_pages
