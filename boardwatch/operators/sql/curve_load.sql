SELECT level, need_exp FROM level_curve
