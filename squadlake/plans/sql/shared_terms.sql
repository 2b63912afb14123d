-- The terms that the definitions share. Times are UTC, without a zone.
WITH RECURSIVE
stats_rows AS (
    SELECT * REPLACE (
        timezone('UTC', synced_at) AS synced_at,
        timezone('UTC', etl_ingested_at) AS etl_ingested_at
    )
    FROM stats_raw
),
set_rows AS (
    SELECT * REPLACE (timezone('UTC', etl_ingested_at) AS etl_ingested_at) FROM strength_sets
),
profile_rows AS (
    SELECT * REPLACE (
        timezone('UTC', date_of_birth) AS date_of_birth,
        timezone('UTC', being_merged_with_expiry_utc) AS being_merged_with_expiry_utc,
        timezone('UTC', etl_ingested_at) AS etl_ingested_at
    )
    FROM profiles_raw
),
wearable_rows AS (
    SELECT * REPLACE (timezone('UTC', etl_ingested_at) AS etl_ingested_at) FROM wearable_raw
),

-- Every scalar of every stats and wearable document, read as each type.
scalars AS (
    SELECT
        dataset,
        ingest_id,
        node.fullkey[3:] AS path,
        node.type,
        node.value ->> '$' AS spelling,
        CASE
            WHEN node.type = 'BOOLEAN' THEN (spelling = 'true')::DOUBLE
            ELSE try_cast(regexp_extract(
                spelling, '^[\s\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\pZ]*$', 1
            ) AS DOUBLE)
        END AS amount
    FROM (
        SELECT 'stats' AS dataset, ingest_id, stats_payload AS document FROM stats_raw
        UNION ALL
        SELECT 'wearable', ingest_id, payload FROM wearable_raw
    ), json_tree(try_cast(document AS JSON)) AS node
    WHERE node.type NOT IN ('OBJECT', 'ARRAY', 'NULL')
),
readings AS (
    SELECT
        dataset,
        ingest_id,
        map(list(path), list(CASE
            WHEN type IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN spelling
            WHEN type = 'DOUBLE' AND amount = trunc(amount)
                THEN try_cast(amount AS HUGEINT)::VARCHAR
        END)) AS texts,
        map(list(path), list(CASE WHEN isfinite(amount) THEN amount END)) AS numbers,
        map(list(path), list(CASE WHEN type = 'BOOLEAN' THEN amount = 1 END)) AS booleans,
        map(list(path), list(CASE
            WHEN type <> 'VARCHAR' THEN CASE amount WHEN 1 THEN true WHEN 0 THEN false END
            WHEN lower(trim(spelling, ' ')) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
            WHEN lower(trim(spelling, ' ')) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false
        END)) AS flags,
        map(list(path), list(CASE
            WHEN regexp_full_match(spelling, '\d{4}-\d\d-\d\d(T[\d:.]+)?')
                THEN try_cast(spelling AS TIMESTAMP)
            WHEN regexp_full_match(spelling, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
                THEN timezone('UTC', try_cast(spelling AS TIMESTAMPTZ))
        END)) AS times
    FROM scalars
    GROUP BY dataset, ingest_id
),

held_ids AS (
    SELECT internal_key, source, lower(trim(id, ' ')) AS external_id
    FROM (
        UNPIVOT (
            SELECT internal_key, tracking_id AS tracking, strength_id::VARCHAR AS strength,
                   profile_id AS profile, wearable_user_id AS wearable, management_id AS management
            FROM athlete_identity
        ) ON COLUMNS(* EXCLUDE (internal_key)) INTO NAME source VALUE id
    )
    WHERE regexp_matches(id, '[^\s\pZ]')
),
owners AS (
    SELECT source, external_id, min(internal_key) AS internal_key FROM held_ids GROUP BY ALL
),
roster_jerseys AS (
    SELECT strength_id, lower(trim(jersey, ' ')) AS jersey_key
    FROM roster
    WHERE regexp_matches(jersey, '[^\s\pZ]')
),
jersey_owners AS (
    SELECT jersey_key, min(internal_key) AS internal_key
    FROM roster_jerseys JOIN athlete_identity USING (strength_id)
    GROUP BY jersey_key
),

typed_stats AS (
    SELECT
        s.*,
        texts,
        numbers,
        flags,
        numbers['total_player_load'] AS total_player_load,
        numbers['total_distance'] AS total_distance,
        lower(trim(texts['athlete_jersey'], ' ')) AS jersey_key,
        coalesce(athlete_id, 'jersey:' || coalesce(jersey_key, '')) AS athlete_tag,
        CASE WHEN numbers['start_time'] > 0 AND numbers['start_time'] < 253402300800
            THEN make_timestamp((numbers['start_time'] * 1e6)::BIGINT) END AS start_at,
        CASE WHEN numbers['end_time'] > 0 AND numbers['end_time'] < 253402300800
            THEN make_timestamp((numbers['end_time'] * 1e6)::BIGINT) END AS end_at,
        coalesce(
            CASE WHEN regexp_full_match(texts['date'], ' *\d{4}-\d\d-\d\d *')
                AND NOT contains(texts['date'], '0000-') THEN try_cast(texts['date'] AS DATE) END,
            start_at::DATE
        ) AS day
    FROM stats_rows s
    LEFT JOIN readings r ON r.dataset = 'stats' AND r.ingest_id = s.ingest_id
),
owned_stats AS (
    SELECT s.*, coalesce(by_id.internal_key, by_jersey.internal_key) AS internal_key
    FROM typed_stats s
    LEFT JOIN owners by_id
        ON by_id.source = 'tracking' AND by_id.external_id = lower(trim(s.athlete_id, ' '))
    LEFT JOIN jersey_owners by_jersey USING (jersey_key)
),
current_stats AS (
    SELECT DISTINCT ON (activity_id, athlete_tag) *
    FROM owned_stats
    ORDER BY etl_ingested_at DESC, ingest_id DESC
),
daily_load AS (
    SELECT internal_key, day, count(*) AS n_sessions, sum(total_player_load) AS player_load,
           sum(total_distance) AS distance
    FROM current_stats
    WHERE internal_key IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
),
calendar_load AS (
    SELECT internal_key, day, first_day, coalesce(player_load, 0) AS player_load
    FROM (
        SELECT internal_key, min(day) AS first_day,
               unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
        FROM daily_load
        GROUP BY internal_key
    )
    LEFT JOIN daily_load USING (internal_key, day)
),
rostered_ids AS (
    SELECT trim(tracking_id, ' ') AS id
    FROM athlete_identity JOIN roster USING (strength_id)
    WHERE regexp_matches(tracking_id, '[^\s\pZ]')
),
rostered_stats AS (
    SELECT
        *,
        (athlete_id IN (SELECT id FROM rostered_ids)) IS TRUE AS by_id,
        (lower(trim(texts['participating_athlete.id'], ' '))
            IN (SELECT lower(id) FROM rostered_ids)) IS TRUE AS by_payload,
        (jersey_key IN (SELECT jersey_key FROM roster_jerseys)) IS TRUE AS by_jersey
    FROM typed_stats
),

typed_sets AS (
    SELECT
        *,
        try_cast(recorded * CASE WHEN recorded > 1e12 THEN 1e3 ELSE 1e6 END AS BIGINT) AS micros,
        CASE WHEN micros / 1e6 >= -62135596800 AND micros / 1e6 < 253402300800
            THEN make_timestamp(micros) END AS recorded_at,
        recorded_at::DATE AS day,
        CASE WHEN regexp_full_match(athlete_reference, ' *[0-9]+ *')
            THEN try_cast(athlete_reference AS BIGINT) END AS strength_id,
        lower(trim(exercise_name, ' ')) AS exercise
    FROM set_rows
),
owned_sets AS (
    SELECT s.*, o.internal_key
    FROM typed_sets s
    LEFT JOIN owners o ON o.source = 'strength' AND o.external_id = s.strength_id::VARCHAR
),
current_sets AS (
    SELECT DISTINCT ON (set_reference) *
    FROM owned_sets ORDER BY etl_ingested_at DESC, ingest_id DESC
),
weighted_sets AS (
    SELECT *
    FROM current_sets
    WHERE strength_id IS NOT NULL AND regexp_matches(exercise, '[^\s\pZ]')
      AND bar_weight > 0 AND isfinite(bar_weight)
),
daily_lifting AS (
    SELECT internal_key, day, count(*) AS n_sets,
           max(peak_velocity) FILTER (isfinite(peak_velocity)) AS best_peak_velocity
    FROM current_sets
    WHERE internal_key IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
),

typed_wearable AS (
    SELECT
        w.*,
        o.internal_key,
        texts,
        numbers,
        times['start'] AS start_at,
        times['end'] AS end_at,
        times['created_at'] AS created_at,
        resource = 'sleep' AND start_at < end_at AND booleans['nap'] IS NOT TRUE AS is_main_sleep,
        (epoch_us(end_at) - epoch_us(start_at)) / 3.6e9 AS length_h
    FROM wearable_rows w
    LEFT JOIN readings r ON r.dataset = 'wearable' AND r.ingest_id = w.ingest_id
    LEFT JOIN owners o ON o.source = 'wearable' AND o.external_id = lower(trim(w.user_id, ' '))
),
current_wearable AS (
    SELECT DISTINCT ON (resource, user_id, record_id) *
    FROM typed_wearable
    ORDER BY etl_ingested_at DESC, ingest_id DESC
),
daily_sleep AS (
    SELECT internal_key, end_at::DATE AS day, sum(length_h) AS sleep_hours
    FROM current_wearable
    WHERE is_main_sleep AND internal_key IS NOT NULL
    GROUP BY ALL
),
daily_recovery AS (
    SELECT internal_key, created_at::DATE AS day,
           avg(numbers['score.recovery_score']) AS recovery_score
    FROM current_wearable
    WHERE resource = 'recovery' AND internal_key IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
),

latest_profiles AS (
    SELECT DISTINCT ON (profile_key) lower(trim(profile_id, ' ')) AS profile_key, *
    FROM profile_rows
    WHERE regexp_matches(profile_id, '[^\s\pZ]')
    ORDER BY etl_ingested_at DESC, ingest_id DESC
),
resolved_stats AS (
    SELECT
        s.ingest_id,
        CASE WHEN id_key IS NOT NULL THEN 'id' WHEN i.internal_key IS NOT NULL THEN 'jersey' END
            AS matched_by,
        i.identity_id, i.internal_key, i.display_name,
        coalesce(i.strength_id, r.strength_id) AS strength_id,
        coalesce(i.profile_id, r.profile_id) AS profile_id,
        i.wearable_user_id, r.display_label AS roster_label, r.jersey AS roster_jersey,
        p.given_name, p.family_name, p.email, p.date_of_birth,
        p.etl_ingested_at AS profile_ingested_at
    FROM (
        SELECT
            ingest_id,
            (SELECT min(internal_key) FROM athlete_identity
             WHERE trim(tracking_id, ' ') = athlete_id AND regexp_matches(tracking_id, '[^\s\pZ]')
            ) AS id_key,
            (SELECT internal_key FROM jersey_owners j WHERE j.jersey_key = t.jersey_key)
                AS wearer_key,
            (SELECT min(strength_id) FROM roster_jerseys j WHERE j.jersey_key = t.jersey_key)
                AS wearer
        FROM typed_stats t
    ) s
    LEFT JOIN athlete_identity i ON i.internal_key = coalesce(id_key, wearer_key)
    LEFT JOIN roster own ON own.strength_id = i.strength_id
    LEFT JOIN roster r ON r.strength_id = coalesce(own.strength_id, wearer)
    LEFT JOIN latest_profiles p
        ON p.profile_key = lower(trim(coalesce(i.profile_id, r.profile_id), ' '))
),

distinct_jumps AS (
    SELECT activity_id, athlete_id, timezone('UTC', event_time) AS event_time,
           CASE WHEN isfinite(jump_height) THEN jump_height END AS jump_height
    FROM (SELECT DISTINCT * FROM jump_events)
    WHERE event_time IS NOT NULL AND jump_attribute > 0 AND isfinite(jump_attribute)
),
owned_jumps AS (
    SELECT internal_key, event_time::DATE AS day, jump_height
    FROM distinct_jumps
    JOIN owners ON source = 'tracking' AND external_id = lower(trim(athlete_id, ' '))
),
daily_jumps AS (
    SELECT internal_key, day, count(*) AS jumps, avg(jump_height) AS jump_height
    FROM owned_jumps
    GROUP BY ALL
),

reported_scores AS (
    SELECT DISTINCT ON (1, 2, 3)
        internal_key, survey_date AS day, lower(trim(metric, ' ')) AS name, score
    FROM wellness_daily
    WHERE internal_key IS NOT NULL AND survey_date IS NOT NULL AND score BETWEEN 1 AND 10
      AND name IN ('soreness', 'mental_wellbeing', 'physical_wellbeing')
    ORDER BY submitted_at DESC NULLS LAST, score DESC
),
daily_scores AS (
    SELECT internal_key, day,
           max(score) FILTER (name = 'soreness') AS soreness,
           max(score) FILTER (name = 'mental_wellbeing') AS mental_wellbeing,
           max(score) FILTER (name = 'physical_wellbeing') AS physical_wellbeing
    FROM reported_scores
    GROUP BY ALL
),
heights_in_context AS (
    SELECT h.*, sleep_hours, soreness, coalesce(l.player_load, 0) AS previous_load
    FROM (
        SELECT internal_key, day, count(*) AS n_jumps, avg(jump_height) AS jump_height
        FROM owned_jumps
        WHERE jump_height > 0
        GROUP BY ALL
    ) h
    LEFT JOIN daily_sleep USING (internal_key, day)
    LEFT JOIN daily_scores USING (internal_key, day)
    LEFT JOIN daily_load l ON l.internal_key = h.internal_key AND l.day = h.day - 1
),

-- A tick is a hundredth of a second since the epoch.
timed_samples AS (
    SELECT
        activity_id, athlete_id, stream_type,
        timezone('UTC', synced_at) AS synced_at,
        ts * 100 + cs AS tick,
        make_timestamp(tick * 10000) AS sample_time,
        CASE WHEN isfinite(COLUMNS('^(o|v|a|hr|pl|x|y)$')) THEN COLUMNS('^(o|v|a|hr|pl|x|y)$') END
    FROM (SELECT DISTINCT * FROM sensor_samples)
    WHERE ts >= -62135596800 AND ts < 253402300800 AND cs IS NOT NULL
),
instants AS (
    SELECT activity_id, athlete_id, tick, sample_time, max(COLUMNS('^(o|v|a|hr|pl|x|y)$'))
    FROM timed_samples
    GROUP BY ALL
)
