WITH metrics AS (
    SELECT
        ingest_id, activity_id, athlete_id, name,
        json_type(try_cast(stats_payload AS JSON), '$.' || name) AS kind,
        CASE WHEN kind IS NULL THEN 0 ELSE numbers[name] END AS amount
    FROM typed_stats, unnest(['total_distance', 'total_player_load', 'field_time']) AS names(name)
    WHERE json_type(try_cast(stats_payload AS JSON)) = 'OBJECT'
)
SELECT
    ingest_id, activity_id, athlete_id,
    max(amount) FILTER (name = 'total_distance') AS total_distance,
    max(amount) FILTER (name = 'total_player_load') AS total_player_load,
    max(amount) FILTER (name = 'field_time') AS field_time
FROM metrics
GROUP BY ALL
HAVING bool_and(kind IS NULL OR kind = 'NULL' OR (kind <> 'BOOLEAN' AND amount IS NOT NULL))
