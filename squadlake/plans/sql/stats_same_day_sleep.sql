SELECT DISTINCT ON (s.ingest_id)
    s.ingest_id, s.day, r.wearable_user_id, w.record_id AS sleep_id, w.payload AS sleep_payload,
    w.etl_ingested_at AS sleep_ingested_at
FROM typed_stats s
JOIN resolved_stats r USING (ingest_id)
LEFT JOIN typed_wearable w
    ON w.resource = 'sleep' AND w.user_id = r.wearable_user_id AND w.start_at::DATE = s.day
    AND regexp_matches(w.user_id, '[^\s\pZ]')
ORDER BY w.etl_ingested_at DESC, w.ingest_id DESC
