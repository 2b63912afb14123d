SELECT DISTINCT ON (s.ingest_id)
    s.ingest_id, s.activity_id, s.internal_key, s.start_at AS session_start, s.total_player_load,
    w.record_id AS sleep_id, w.length_h AS sleep_hours,
    (epoch_us(s.start_at) - epoch_us(w.end_at)) / 3.6e9 AS hours_awake
FROM current_stats s
LEFT JOIN current_wearable w
    ON w.is_main_sleep AND w.internal_key = s.internal_key
    AND w.end_at BETWEEN s.start_at - INTERVAL 24 HOUR AND s.start_at
WHERE s.internal_key IS NOT NULL AND s.start_at IS NOT NULL
ORDER BY w.end_at DESC, w.etl_ingested_at DESC, w.ingest_id DESC
