WITH steps AS (
    SELECT *, tick - lag(tick) OVER in_time AS pause,
           o - lag(o IGNORE NULLS) OVER in_time AS o_step,
           pl - lag(pl IGNORE NULLS) OVER in_time AS pl_step
    FROM instants
    WINDOW in_time AS (PARTITION BY activity_id, athlete_id ORDER BY tick)
)
SELECT
    activity_id, athlete_id,
    count(*) AS n_instants,
    (max(tick) - min(tick)) / 100 AS duration_s,
    count(*) FILTER (pause > 100) AS n_gaps,
    coalesce(sum(o_step) FILTER (o_step > 0), 0) AS distance,
    coalesce(sum(pl_step) FILTER (pl_step > 0), 0) AS player_load,
    avg(v) AS mean_v, max(v) AS max_v,
    avg(hr) FILTER (hr > 0) AS mean_hr, max(hr) FILTER (hr > 0) AS max_hr
FROM steps
GROUP BY activity_id, athlete_id
