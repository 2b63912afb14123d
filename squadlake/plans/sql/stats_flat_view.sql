SELECT
    ingest_id, activity_id, athlete_id, athlete_key, synced_at, etl_ingested_at,
    texts['date_id'] AS date_id,
    texts['date_name'] AS date_name,
    texts['date'] AS stats_date,
    texts['activity_name'] AS activity_name,
    texts['period_name'] AS period_name,
    texts['team_name'] AS team_name,
    texts['position_name'] AS position_name,
    texts['athlete_jersey'] AS athlete_jersey,
    numbers['start_time'] AS start_time,
    numbers['end_time'] AS end_time,
    numbers['field_time'] AS field_time,
    numbers['bench_time'] AS bench_time,
    total_distance,
    numbers['total_duration'] AS total_duration,
    total_player_load,
    numbers['peak_player_load'] AS peak_player_load,
    numbers['total_2d_player_load'] AS total_2d_player_load,
    numbers['max_vel'] AS max_vel,
    numbers['max_heart_rate'] AS max_heart_rate,
    numbers['min_heart_rate'] AS min_heart_rate,
    numbers['hsr'] AS hsr,
    numbers['velocity_exertion'] AS velocity_exertion,
    numbers['heart_rate_exertion'] AS heart_rate_exertion,
    numbers['equivalent_distance'] AS equivalent_distance,
    numbers['total_acceleration_load'] AS total_acceleration_load,
    flags['is_injected'] AS is_injected,
    flags['is_demo_data'] AS is_demo_data,
    numbers['athlete_weight'] AS athlete_weight,
    uuids[1] AS participating_athlete_id,
    uuids[2] AS source_activity_id,
    stats_payload
FROM (
    SELECT *, list_transform(
        [texts['participating_athlete.id'], texts['source_activity_id']],
        lambda id: try_cast(regexp_replace(id, 'urn:uuid:|[{}-]', '', 'g') AS UUID)::VARCHAR
    ) AS uuids
    FROM typed_stats
)
