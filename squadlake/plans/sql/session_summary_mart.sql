WITH sessions AS (
    SELECT
        activity_id,
        last(texts['activity_name'] ORDER BY etl_ingested_at, ingest_id) AS activity_name,
        last(texts['team_name'] ORDER BY etl_ingested_at, ingest_id) AS team_name,
        last(day ORDER BY etl_ingested_at, ingest_id) AS day,
        count(*) AS n_athletes,
        sum(total_player_load) AS total_load,
        avg(total_player_load) AS mean_load,
        max(total_player_load) AS max_load,
        sum(total_distance) AS total_distance
    FROM current_stats
    GROUP BY activity_id
)
SELECT sessions.*, coalesce(n, 0) AS jumps, total_load / n AS load_index
FROM sessions
LEFT JOIN (SELECT activity_id, count(*) AS n FROM distinct_jumps GROUP BY ALL) USING (activity_id)
