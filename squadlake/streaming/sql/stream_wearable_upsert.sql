SELECT DISTINCT ON (resource, user_id, record_id)
    resource, user_id, record_id, ingest_id, payload, etl_ingested_at,
    count(*) OVER (PARTITION BY resource, user_id, record_id) AS n_deliveries
FROM wearable_rows
ORDER BY etl_ingested_at DESC, ingest_id DESC
