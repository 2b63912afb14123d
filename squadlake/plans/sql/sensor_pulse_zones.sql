WITH beats AS (
    SELECT *, max(hr) OVER (PARTITION BY athlete_id) AS athlete_max_hr,
           count(*) OVER (PARTITION BY activity_id, athlete_id) AS in_stream
    FROM instants
    WHERE hr > 0
)
SELECT activity_id, athlete_id,
       (1 + len(list_filter([6, 7, 8, 9], lambda k: 10 * hr >= k * athlete_max_hr)))::INT AS zone,
       athlete_max_hr, count(*) / 10 AS seconds, count(*) / max(in_stream) AS share
FROM beats
GROUP BY ALL
