-- Shared views of the reference SQL: raw entries of pages and files, the
-- deduplicated snapshot, day pairs, the curve and one-day gains.
page_entries AS (
  SELECT u.date AS date, u.ranking AS ranking, u.character_name AS character_name, u.world_name AS world_name,
         u.class_name AS class_name, u.sub_class_name AS sub_class_name, u.character_level AS character_level,
         u.character_exp AS character_exp, u.character_popularity AS character_popularity,
         u.character_guildname AS character_guildname,
         'fetch' AS source_kind, p.fetch_id AS fetch_id, CAST(NULL AS VARCHAR) AS file_name,
         p.fetched_at AS source_time, p.file_date AS source_date, [p.file_date] AS source_dates,
         0 AS page_index, CAST(i - 1 AS INTEGER) AS entry_index
  FROM rank_pages p, unnest(p.ranking) WITH ORDINALITY AS t(u, i)
  WHERE p.ranking IS NOT NULL
),
file_bodies AS (
  SELECT file_name, saved_at,
         CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS b
  FROM snapshot_files
),
file_arrays AS (
  SELECT file_name, saved_at, regexp_extract_all(file_name, '\d{4}-\d{2}-\d{2}') AS source_dates,
         from_json(CASE WHEN json_valid(b) THEN b ELSE '[]' END, '["JSON"]') AS pages
  FROM file_bodies
  WHERE json_valid(b) AND json_type(CASE WHEN json_valid(b) THEN b ELSE '0' END) = 'ARRAY'
),
file_pages AS (
  SELECT file_name, saved_at, source_dates, CAST(i - 1 AS INTEGER) AS page_index, pg AS page_text,
         from_json(pg, '{"ranking":[{"date":"VARCHAR","ranking":"BIGINT","character_name":"VARCHAR","world_name":"VARCHAR","class_name":"VARCHAR","sub_class_name":"VARCHAR","character_level":"BIGINT","character_exp":"BIGINT","character_popularity":"BIGINT","character_guildname":"VARCHAR"}]}').ranking AS rk
  FROM file_arrays, unnest(pages) WITH ORDINALITY AS t(pg, i)
),
file_entries AS (
  SELECT u.date AS date, u.ranking AS ranking, u.character_name AS character_name, u.world_name AS world_name,
         u.class_name AS class_name, u.sub_class_name AS sub_class_name, u.character_level AS character_level,
         u.character_exp AS character_exp, u.character_popularity AS character_popularity,
         u.character_guildname AS character_guildname,
         'file' AS source_kind, CAST(NULL AS BIGINT) AS fetch_id, file_name,
         saved_at AS source_time, source_dates[1] AS source_date, source_dates,
         page_index, CAST(i - 1 AS INTEGER) AS entry_index
  FROM file_pages, unnest(rk) WITH ORDINALITY AS t(u, i)
  WHERE rk IS NOT NULL
),
raw_entries AS (
  SELECT * FROM page_entries UNION ALL SELECT * FROM file_entries
),
good_entries AS (
  SELECT * REPLACE (TRY_CAST(date AS DATE) AS date), date AS date_text
  FROM raw_entries
  WHERE TRY_CAST(date AS DATE) IS NOT NULL AND character_name IS NOT NULL AND world_name IS NOT NULL
),
snapshot AS (
  SELECT date, world_name, character_name, character_level, character_exp, class_name, sub_class_name,
         CASE WHEN sub_class_name = '' THEN class_name ELSE sub_class_name END AS class,
         ranking, character_popularity, character_guildname
  FROM good_entries
  QUALIFY row_number() OVER (
    PARTITION BY date, world_name, character_name
    ORDER BY list_contains(source_dates, date_text) DESC, source_time DESC NULLS LAST,
             ranking ASC NULLS LAST, fetch_id DESC NULLS LAST, file_name DESC NULLS LAST,
             page_index DESC, entry_index DESC) = 1
),
page_snapshot AS (
  SELECT date, world_name, character_name, character_level, character_exp, class_name, sub_class_name,
         CASE WHEN sub_class_name = '' THEN class_name ELSE sub_class_name END AS class,
         ranking, character_popularity, character_guildname
  FROM good_entries WHERE source_kind = 'fetch'
  QUALIFY row_number() OVER (
    PARTITION BY date, world_name, character_name
    ORDER BY list_contains(source_dates, date_text) DESC, source_time DESC NULLS LAST,
             ranking ASC NULLS LAST, fetch_id DESC NULLS LAST, page_index DESC, entry_index DESC) = 1
),
pairs AS (
  SELECT t.date, t.world_name, t.character_name, t.class, y.class AS prev_class,
         y.character_level AS prev_level, t.character_level, y.character_exp AS prev_exp, t.character_exp,
         t.character_level - y.character_level AS level_up_amount
  FROM snapshot t JOIN snapshot y
    ON y.world_name = t.world_name AND y.character_name = t.character_name AND y.date = t.date - 1
),
curve AS (
  SELECT level, need_exp FROM level_curve
),
lifetime AS (
  SELECT level, need_exp, CAST(COALESCE(SUM(need_exp) OVER (ORDER BY level ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS base
  FROM curve
  UNION ALL
  SELECT 300, NULL, CAST(SUM(need_exp) AS BIGINT) FROM curve
),
gains AS (
  SELECT p.date, p.world_name, p.character_name, p.class, p.character_level, p.character_exp,
         CASE WHEN p.level_up_amount = 0 THEN p.character_exp - p.prev_exp
              ELSE c.need_exp - p.prev_exp + p.character_exp END AS increase_exp,
         p.level_up_amount
  FROM pairs p JOIN curve c ON c.level = p.prev_level
),
forecast AS (
  SELECT g.character_name, g.class, g.character_level, c.need_exp - g.character_exp AS need_exp_level_up,
         g.increase_exp, g.date, g.world_name,
         CASE WHEN g.increase_exp = 0 THEN 'we need you T^T'
              WHEN g.increase_exp >= c.need_exp - g.character_exp THEN 'Congratulation!'
              ELSE CAST(CAST(sign(c.need_exp - g.character_exp) * sign(g.increase_exp) *
                   floor((2 * abs(c.need_exp - g.character_exp) + abs(g.increase_exp)) / (2 * abs(g.increase_exp))) AS BIGINT) AS VARCHAR) || '.0'
         END AS need_day_level_up,
         g.character_name || '-' || strftime(g.date, '%Y-%m-%d') AS key_value
  FROM gains g JOIN curve c ON c.level = g.character_level
)
