WITH c AS (SELECT world_name, character_name, min(date) AS cohort_date FROM snapshot GROUP BY ALL),
sz AS (SELECT world_name, cohort_date, count(*) AS cohort_size FROM c GROUP BY ALL),
last AS (SELECT world_name, max(date) AS last FROM snapshot GROUP BY ALL),
cells AS (
  SELECT sz.world_name, sz.cohort_date, CAST(o AS INTEGER) AS day_offset, sz.cohort_size
  FROM sz JOIN last ON last.world_name = sz.world_name, range(1, 8) t(o)
  WHERE sz.cohort_date + CAST(o AS INTEGER) <= last.last
), kept AS (
  SELECT c.world_name, c.cohort_date, CAST(s.date - c.cohort_date AS INTEGER) AS day_offset, count(*) AS retained
  FROM c JOIN snapshot s ON s.world_name = c.world_name AND s.character_name = c.character_name
  WHERE s.date - c.cohort_date BETWEEN 1 AND 7 GROUP BY ALL
)
SELECT cells.world_name, cells.cohort_date, cells.day_offset, cells.cohort_size, COALESCE(kept.retained, 0) AS retained,
       COALESCE(kept.retained, 0) / cells.cohort_size AS retention
FROM cells LEFT JOIN kept ON kept.world_name = cells.world_name AND kept.cohort_date = cells.cohort_date AND kept.day_offset = cells.day_offset
