WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER in_time + INTERVAL 30 SECOND AS begins
    FROM distinct_jumps
    WINDOW in_time AS (PARTITION BY activity_id, athlete_id ORDER BY event_time)
),
bouts AS (
    SELECT *, count(*) FILTER (begins) OVER in_time AS bout
    FROM marked
    WINDOW in_time AS (PARTITION BY activity_id, athlete_id ORDER BY event_time)
)
SELECT activity_id, athlete_id, min(event_time) AS start_at, max(event_time) AS end_at,
       count(*) AS n_jumps, avg(jump_height) AS mean_height, max(jump_height) AS max_height
FROM bouts
GROUP BY activity_id, athlete_id, bout
