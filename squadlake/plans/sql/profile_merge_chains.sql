WITH RECURSIVE pointers AS (
    SELECT profile_key AS id, lower(trim(being_merged_with_profile_id, ' ')) AS target
    FROM latest_profiles
    WHERE regexp_matches(being_merged_with_profile_id, '[^\s\pZ]')
),
walks AS (
    SELECT profile_key, profile_key AS reached, [profile_key] AS visited FROM latest_profiles
    UNION ALL
    SELECT profile_key, target, list_append(visited, target)
    FROM walks JOIN pointers ON id = reached
    WHERE NOT list_contains(visited, target)
)
SELECT
    profile_key AS profile_id,
    reached AS surviving_id,
    (len(visited) - 1)::INT AS hops,
    CASE
        WHEN reached IS NULL THEN 'loop'
        WHEN hops = 0 THEN 'kept'
        WHEN reached IN (SELECT profile_key FROM latest_profiles) THEN 'merged'
        ELSE 'dangling'
    END AS outcome
FROM latest_profiles
LEFT JOIN (SELECT * FROM walks WHERE reached NOT IN (SELECT id FROM pointers)) USING (profile_key)
