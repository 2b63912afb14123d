SELECT internal_key, day, coalesce(n_sessions, 0) AS n_sessions, player_load, distance,
       coalesce(daily_jumps.jumps, 0) AS jumps, player_load / daily_jumps.jumps AS load_index,
       coalesce(n_sets, 0) AS n_sets, best_peak_velocity, coalesce(n_sleeps, 0) AS n_sleeps
FROM daily_load
FULL JOIN daily_jumps USING (internal_key, day)
FULL JOIN daily_lifting USING (internal_key, day)
FULL JOIN (
    SELECT internal_key, start_at::DATE AS day, count(*) AS n_sleeps
    FROM current_wearable
    WHERE resource = 'sleep' AND internal_key IS NOT NULL AND start_at IS NOT NULL
    GROUP BY ALL
) USING (internal_key, day)
