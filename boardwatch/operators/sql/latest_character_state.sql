SELECT world_name, character_name, min(date) AS first_seen, max(date) AS last_seen, count(*) AS days_seen,
       arg_max_null(character_level, date) AS character_level, arg_max_null(character_exp, date) AS character_exp,
       arg_max_null(class, date) AS class, arg_max_null(character_guildname, date) AS character_guildname
FROM snapshot GROUP BY ALL
