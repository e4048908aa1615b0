SELECT DISTINCT level, rule FROM (
  SELECT level, 'duplicate_level' AS rule FROM level_curve WHERE level IS NOT NULL GROUP BY level HAVING count(*) > 1
  UNION ALL
  SELECT level, 'null_value' FROM level_curve WHERE level IS NULL OR need_exp IS NULL
  UNION ALL
  SELECT level, 'non_positive' FROM level_curve WHERE need_exp <= 0
  UNION ALL
  SELECT level, 'not_increasing' FROM (
    SELECT level, lo, lag(hi) OVER (ORDER BY level) AS prev_hi
    FROM (SELECT level, min(need_exp) AS lo, max(need_exp) AS hi FROM level_curve WHERE level IS NOT NULL GROUP BY level)
  ) WHERE prev_hi IS NOT NULL AND lo IS NOT NULL AND lo <= prev_hi
  UNION ALL
  SELECT CAST(l AS BIGINT), 'missing_level' FROM range(260, 300) t(l) WHERE l NOT IN (SELECT level FROM level_curve WHERE level IS NOT NULL)
)
