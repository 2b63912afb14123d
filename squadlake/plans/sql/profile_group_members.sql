WITH present AS (
    SELECT DISTINCT ON (tenant_id, id)
        tenant_id, lower(trim(profile_id, ' ')) AS id, given_name, family_name,
        list_distinct(regexp_extract_all(group_id, '[^,\s\pZ]([^,]*[^,\s\pZ])?')) AS names
    FROM profile_rows
    ORDER BY etl_ingested_at DESC, ingest_id DESC
)
SELECT tenant_id, group_id, id AS profile_id, given_name, family_name,
       count(*) OVER (PARTITION BY tenant_id, group_id) AS group_size
FROM present, unnest(CASE WHEN len(names) > 0 THEN names ELSE [''] END) AS memberships(group_id)
