SELECT * EXCLUDE (micros, recorded_at, day, strength_id, exercise)
FROM typed_sets
WHERE strength_id IN (SELECT strength_id FROM roster)
