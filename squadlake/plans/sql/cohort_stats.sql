SELECT ingest_id, activity_id, athlete_id, athlete_key, stats_payload, synced_at, etl_ingested_at,
       by_id, by_payload, by_jersey
FROM rostered_stats
WHERE by_id OR by_payload OR by_jersey
