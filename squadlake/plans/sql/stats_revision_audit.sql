WITH compared AS (
    SELECT ingest_id, activity_id, athlete_tag, lag(ingest_id) OVER by_age AS previous_ingest_id,
           lag(total_player_load) OVER by_age AS old_load, total_player_load AS new_load,
           etl_ingested_at AS revised_at
    FROM typed_stats
    WINDOW by_age AS (PARTITION BY activity_id, athlete_tag ORDER BY etl_ingested_at, ingest_id)
)
SELECT *, (row_number() OVER by_age)::INT AS revision
FROM compared
WHERE previous_ingest_id IS NOT NULL AND old_load IS DISTINCT FROM new_load
WINDOW by_age AS (PARTITION BY activity_id, athlete_tag ORDER BY revised_at, ingest_id)
