WITH loads AS (
    SELECT 'stats_raw' AS table_name, [activity_id, athlete_tag] AS natural_key, etl_ingested_at
    FROM typed_stats
    UNION ALL
    SELECT 'strength_sets', [set_reference], etl_ingested_at FROM set_rows
    UNION ALL
    SELECT 'profiles_raw', [tenant_id, lower(trim(profile_id, ' '))], etl_ingested_at
    FROM profile_rows
    UNION ALL
    SELECT 'wearable_raw', [resource, user_id, record_id], etl_ingested_at FROM wearable_rows
),
numbered AS (
    SELECT *, etl_ingested_at::DATE AS load_day,
           row_number() OVER (PARTITION BY table_name, natural_key ORDER BY etl_ingested_at) AS nth
    FROM loads
)
SELECT
    table_name,
    load_day,
    count(*) AS n_rows,
    count(*) FILTER (nth = 1) AS n_new,
    (sum(count(*)) OVER by_day)::BIGINT AS total_rows,
    max(etl_ingested_at) AS last_ingested_at,
    (load_day - lag(load_day) OVER by_day)::INT AS days_since_previous
FROM numbered
GROUP BY table_name, load_day
WINDOW by_day AS (PARTITION BY table_name ORDER BY load_day)
