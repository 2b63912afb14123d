SELECT set_reference, strength_id, exercise, recorded_at, bar_weight,
       max(bar_weight) OVER earlier AS previous_best
FROM weighted_sets
WHERE recorded_at IS NOT NULL
WINDOW earlier AS (
    PARTITION BY strength_id, exercise ORDER BY recorded_at, set_reference
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY previous_best IS NULL OR bar_weight > previous_best
