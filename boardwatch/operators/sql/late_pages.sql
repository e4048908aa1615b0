SELECT fetch_id, CAST(file_date AS DATE) AS file_date, world_name, page_no, fetched_at,
       (epoch_us(fetched_at) - (CAST(file_date AS DATE) - DATE '1970-01-01' + 1) * 86400000000) / 3600000000.0 AS lateness_hours
FROM rank_pages
WHERE epoch_us(fetched_at) >= (CAST(file_date AS DATE) - DATE '1970-01-01' + 2) * 86400000000
