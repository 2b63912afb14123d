SELECT set_reference, ingest_id, recorded_at, day, strength_id, internal_key, exercise, bar_weight,
       rep_count, mean_velocity, peak_velocity, n_versions
FROM current_sets
JOIN (SELECT set_reference, count(*) AS n_versions FROM set_rows GROUP BY ALL) USING (set_reference)
