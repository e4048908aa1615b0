WITH totals AS (
  SELECT s.world_name, s.character_name, s.class, s.date, l.base + s.character_exp AS total
  FROM snapshot s JOIN lifetime l ON l.level = s.character_level WHERE l.base + s.character_exp IS NOT NULL
), steps AS (
  SELECT a.*, b.date AS next_date, b.total AS next_total, b.class AS next_class
  FROM totals a ASOF JOIN totals b
    ON a.world_name = b.world_name AND a.character_name = b.character_name AND a.date < b.date
)
SELECT CAST(d AS DATE) AS date, world_name, character_name, next_class AS class, CAST(d AS DATE) = next_date AS observed,
       CAST(next_date - date AS INTEGER) AS gap_days, (next_total - total) / (next_date - date) AS gain,
       total + (next_total - total) / (next_date - date) * (CAST(d AS DATE) - date) AS lifetime_exp
FROM steps, generate_series(date + 1, next_date, INTERVAL 1 DAY) AS days(d)
