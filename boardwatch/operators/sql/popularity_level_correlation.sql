SELECT date, world_name, class, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(character_level) > 0 AND var_pop(character_popularity) > 0
            THEN corr(character_level, character_popularity) END AS correlation
FROM snapshot WHERE character_popularity IS NOT NULL GROUP BY ALL
