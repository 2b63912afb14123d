WITH pulls AS (
    SELECT * REPLACE (lower(trim(profile_id, ' ')) AS profile_id),
           [given_name, family_name, email, group_id] AS content
    FROM profile_rows
),
compared AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER by_age AS begins
    FROM pulls
    WINDOW by_age AS (PARTITION BY tenant_id, profile_id ORDER BY etl_ingested_at, ingest_id)
),
numbered AS (
    SELECT *, (sum(begins::INT) OVER by_age)::INT AS version
    FROM compared
    WINDOW by_age AS (PARTITION BY tenant_id, profile_id ORDER BY etl_ingested_at, ingest_id)
)
SELECT
    tenant_id, profile_id, version, given_name, family_name, email, group_id,
    min(etl_ingested_at) AS valid_from,
    lead(min(etl_ingested_at)) OVER (PARTITION BY tenant_id, profile_id ORDER BY version)
        AS valid_to,
    count(*) AS n_pulls
FROM numbered
GROUP BY tenant_id, profile_id, version, given_name, family_name, email, group_id
