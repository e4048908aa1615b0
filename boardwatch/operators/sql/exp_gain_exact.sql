WITH g AS (
  SELECT p.date, p.world_name, p.character_name, p.class, p.character_level,
         (a.base + p.character_exp) - (b.base + p.prev_exp) AS increase_exp, p.level_up_amount
  FROM pairs p JOIN lifetime a ON a.level = p.character_level JOIN lifetime b ON b.level = p.prev_level
)
SELECT *, CAST(rank() OVER (PARTITION BY date, world_name ORDER BY increase_exp DESC) AS INTEGER) AS exp_rank FROM g
