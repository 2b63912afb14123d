SELECT *
FROM (
    SELECT internal_key, day, 'tracking' AS source, 'player_load' AS metric, player_load AS value
    FROM daily_load
    UNION ALL
    SELECT internal_key, day, 'tracking', 'jumps', jumps FROM daily_jumps
    UNION ALL
    SELECT internal_key, day, 'tracking', 'jump_height', jump_height FROM daily_jumps
    UNION ALL
    SELECT internal_key, day, 'strength', 'peak_velocity', best_peak_velocity FROM daily_lifting
    UNION ALL
    SELECT internal_key, day, 'wearable', 'sleep_hours', sleep_hours FROM daily_sleep
    UNION ALL
    SELECT internal_key, day, 'wearable', 'recovery_score', recovery_score FROM daily_recovery
    UNION ALL
    SELECT internal_key, day, 'wellness', name, score
    FROM reported_scores JOIN athlete_identity USING (internal_key)
)
WHERE value IS NOT NULL
