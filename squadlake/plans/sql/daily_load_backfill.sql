WITH known_then AS (
    SELECT DISTINCT ON (activity_id, athlete_tag) *
    FROM owned_stats
    WHERE etl_ingested_at < TIMESTAMP '2024-01-15'
    ORDER BY etl_ingested_at DESC, ingest_id DESC
)
SELECT internal_key, day, count(*) AS n_sessions, sum(total_player_load) AS player_load,
       false AS backfilled
FROM known_then
WHERE internal_key IS NOT NULL AND day NOT BETWEEN DATE '2024-01-13' AND DATE '2024-01-19'
GROUP BY internal_key, day
UNION ALL
SELECT internal_key, day, n_sessions, player_load, true
FROM daily_load
WHERE day BETWEEN DATE '2024-01-13' AND DATE '2024-01-19'
