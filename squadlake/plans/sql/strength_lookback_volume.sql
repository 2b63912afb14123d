SELECT mode, strength_id, count(*) AS n_sets,
       sum(bar_weight * rep_count) FILTER (isfinite(bar_weight)) AS volume_kg,
       min(recorded_at) AS first_at, max(recorded_at) AS last_at
FROM current_sets
JOIN (VALUES
    ('calendar', TIMESTAMP '2024-01-16', TIMESTAMP '2024-01-22 23:59:59.999999'),
    ('script', TIMESTAMP '2024-01-15', TIMESTAMP '2024-01-22 23:59:59.999999'),
    ('rolling', TIMESTAMP '2024-01-15 14:00:00', TIMESTAMP '2024-01-22 14:00:00')
) AS rules(mode, earliest, latest) ON recorded_at BETWEEN earliest AND latest
WHERE strength_id IS NOT NULL
GROUP BY mode, strength_id
