WITH objects AS (
    SELECT dataset, try_cast(document AS JSON) AS content
    FROM (
        SELECT 'stats' AS dataset, stats_payload AS document FROM stats_raw
        UNION ALL SELECT 'sets', raw FROM strength_sets
        UNION ALL SELECT 'profiles', raw FROM profiles_raw
        UNION ALL SELECT 'wearable:' || resource, payload FROM wearable_raw
    )
    WHERE json_type(content) = 'OBJECT'
)
SELECT
    dataset,
    entry.key AS field,
    count(*) AS n_rows,
    count(*) FILTER (entry.type = 'NULL') AS n_null,
    count(*) FILTER (entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS n_number,
    count(*) FILTER (entry.type = 'VARCHAR') AS n_string,
    count(*) FILTER (entry.type = 'BOOLEAN') AS n_boolean,
    count(*) FILTER (entry.type IN ('OBJECT', 'ARRAY')) AS n_nested,
    count(*) / n_documents AS share
FROM objects
JOIN (SELECT dataset, count(*) AS n_documents FROM objects GROUP BY dataset) USING (dataset),
json_each(content) AS entry
GROUP BY dataset, field, n_documents
