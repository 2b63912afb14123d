SELECT internal_key, day, player_load, coalesce(jumps, 0) AS jumps, jump_height, soreness,
       mental_wellbeing, physical_wellbeing, next_day_soreness
FROM daily_load
FULL JOIN daily_jumps USING (internal_key, day)
LEFT JOIN daily_scores USING (internal_key, day)
LEFT JOIN (
    SELECT internal_key, day - 1 AS day, soreness AS next_day_soreness FROM daily_scores
) USING (internal_key, day)
