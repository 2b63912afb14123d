SELECT activity_id, athlete_id,
       (row_number() OVER (PARTITION BY activity_id, athlete_id ORDER BY tick))::INT AS place,
       sample_time, v, a, hr, x, y
FROM instants
QUALIFY place <= 3
