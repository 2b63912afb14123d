WITH coverage AS (
    SELECT
        r.strength_id,
        o.internal_key,
        (SELECT max(day) FROM current_stats s WHERE s.internal_key = o.internal_key)
            AS last_session_day,
        (SELECT max(day) FROM current_sets s WHERE s.strength_id = r.strength_id) AS last_lift_day,
        (SELECT max(day) FROM daily_sleep s WHERE s.internal_key = o.internal_key)
            AS last_sleep_day,
        EXISTS (FROM latest_profiles WHERE profile_key = lower(trim(r.profile_id, ' ')))
            AS has_profile
    FROM roster r
    LEFT JOIN owners o ON o.source = 'strength' AND o.external_id = r.strength_id::VARCHAR
)
SELECT *,
       (4 - list_count([last_session_day, last_lift_day, last_sleep_day]) - has_profile::INT)::INT
    AS n_missing
FROM coverage
