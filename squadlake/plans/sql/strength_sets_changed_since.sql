SELECT set_reference, recorded_at, make_timestamp((modified * 1e6)::BIGINT) AS modified_at,
       athlete_reference, exercise_name, bar_weight
FROM current_sets
WHERE day BETWEEN DATE '2024-01-01' AND DATE '2024-01-21'
  AND modified >= epoch(TIMESTAMP '2024-01-15') AND modified < 253402300800
