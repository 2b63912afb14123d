SELECT source, vendor_id, count(*) AS n_rows, min(etl_ingested_at) AS first_loaded_at,
       max(etl_ingested_at) AS last_loaded_at
FROM (
    SELECT 'tracking' AS source, athlete_tag AS vendor_id, internal_key, etl_ingested_at
    FROM owned_stats
    UNION ALL
    SELECT 'strength', coalesce(strength_id::VARCHAR, trim(athlete_reference, ' '), ''),
           internal_key, etl_ingested_at
    FROM owned_sets
    UNION ALL
    SELECT 'wearable', user_id, internal_key, etl_ingested_at FROM typed_wearable
)
WHERE internal_key IS NULL
GROUP BY source, vendor_id
