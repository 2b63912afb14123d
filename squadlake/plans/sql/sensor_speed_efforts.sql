WITH marked AS (
    SELECT *,
           (lag(v) OVER in_time >= 3 AND tick - lag(tick) OVER in_time <= 20) IS NOT TRUE AS begins
    FROM instants
    WINDOW in_time AS (PARTITION BY activity_id, athlete_id ORDER BY tick)
),
runs AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY activity_id, athlete_id ORDER BY tick) AS run
    FROM marked
    WHERE v >= 3
)
SELECT activity_id, athlete_id, min(sample_time) AS start_at, max(sample_time) AS end_at,
       count(*) AS n_instants, max(v) AS peak_v, avg(v) AS mean_v
FROM runs
GROUP BY activity_id, athlete_id, run
HAVING max(tick) - min(tick) >= 100
