-- The facts beside their members' attributes. The members' keys are made up by each build.
SELECT fact, ingest_id, internal_key, display_name, day,
       date_trunc('week', day)::DATE AS week_start, date_trunc('month', day)::DATE AS month_start,
       year(day) AS season, label, value
FROM (
    SELECT 'session', ingest_id, internal_key, day, texts['activity_name'], total_player_load
    FROM current_stats
    UNION ALL
    SELECT 'set', ingest_id, internal_key, day, exercise_name,
           CASE WHEN isfinite(peak_velocity) THEN peak_velocity END
    FROM current_sets
    UNION ALL
    SELECT 'sleep', ingest_id, internal_key, end_at::DATE, NULL, length_h
    FROM current_wearable
    WHERE is_main_sleep
) AS facts(fact, ingest_id, internal_key, day, label, value)
LEFT JOIN athlete_identity USING (internal_key)
