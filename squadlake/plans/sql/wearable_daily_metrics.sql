WITH dated AS (
    SELECT *, (CASE resource
        WHEN 'sleep' THEN CASE WHEN is_main_sleep THEN end_at END
        WHEN 'recovery' THEN created_at
        WHEN 'cycle' THEN start_at
        WHEN 'workout' THEN start_at
    END)::DATE AS day
    FROM current_wearable
),
days AS (
    SELECT
        user_id,
        day,
        sum(length_h) FILTER (resource = 'sleep') AS sleep_hours,
        last(numbers ORDER BY etl_ingested_at, ingest_id) FILTER (resource = 'recovery') AS morning,
        last(numbers ORDER BY etl_ingested_at, ingest_id) FILTER (resource = 'cycle') AS whole_day,
        count(*) FILTER (resource = 'workout') AS n_workouts
    FROM dated
    WHERE day IS NOT NULL
    GROUP BY user_id, day
)
SELECT user_id, day, sleep_hours, morning['score.recovery_score'] AS recovery_score,
       morning['score.resting_heart_rate'] AS resting_heart_rate, morning['score.hrv'] AS hrv,
       whole_day['score.strain'] AS day_strain, n_workouts
FROM days
