WITH stays AS (
  SELECT world_name, guild_name, character_name, CAST(joined_on AS DATE) AS joined, CAST(left_on AS DATE) AS gone FROM guild_memberships
), members AS (
  SELECT DISTINCT s.date, s.world_name, g.guild_name, s.character_name
  FROM snapshot s JOIN stays g USING (world_name, character_name)
  WHERE g.joined <= s.date AND (g.gone IS NULL OR g.gone > s.date)
), later AS (
  SELECT m.*, CAST(k AS INTEGER) AS day_offset, m.date + CAST(k AS INTEGER) AS later
  FROM members m, range(1, 8) AS r(k)
), flagged AS (
  SELECT l.*, EXISTS (SELECT 1 FROM snapshot s WHERE s.date = l.later AND s.world_name = l.world_name AND s.character_name = l.character_name) AS board,
         EXISTS (SELECT 1 FROM stays g WHERE g.world_name = l.world_name AND g.guild_name = l.guild_name AND g.character_name = l.character_name
                 AND g.joined <= l.later AND (g.gone IS NULL OR g.gone > l.later)) AS guild
  FROM later l WHERE EXISTS (SELECT 1 FROM snapshot s WHERE s.date = l.later AND s.world_name = l.world_name)
)
SELECT date, world_name, guild_name, day_offset, count(*) AS members, count(*) FILTER (WHERE board AND guild) AS stayed,
       count(*) FILTER (WHERE board AND NOT guild) AS left_guild, count(*) FILTER (WHERE NOT board AND guild) AS left_board,
       count(*) FILTER (WHERE NOT board AND NOT guild) AS left_both
FROM flagged GROUP BY ALL
