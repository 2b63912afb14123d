SELECT activity_id, athlete_tag, ingest_id, athlete_id, etl_ingested_at, day, total_player_load,
       total_distance, n_versions, first_ingested_at
FROM current_stats
JOIN (
    SELECT activity_id, athlete_tag, count(*) AS n_versions,
           min(etl_ingested_at) AS first_ingested_at
    FROM typed_stats
    GROUP BY ALL
) USING (activity_id, athlete_tag)
