WITH RECURSIVE links AS (
    SELECT DISTINCT a.internal_key AS here, b.internal_key AS there
    FROM held_ids a JOIN held_ids b USING (source, external_id)
),
reachable AS (
    SELECT internal_key, internal_key AS other FROM athlete_identity
    UNION
    SELECT internal_key, there FROM reachable JOIN links ON here = other
)
SELECT r.internal_key, min(other) AS person_key, count(*) AS n_rows,
       count(DISTINCT i.strength_id) AS n_strength_ids
FROM reachable r JOIN athlete_identity i ON i.internal_key = other
GROUP BY r.internal_key
