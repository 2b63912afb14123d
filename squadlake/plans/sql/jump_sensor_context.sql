SELECT j.*, count(*) AS n_samples, max(v) FILTER (sample_time <= event_time) AS approach_v,
       max(abs(a)) AS peak_accel, avg(hr) FILTER (hr > 0) AS mean_hr
FROM (
    SELECT activity_id, athlete_id, event_time, max(jump_height) AS jump_height
    FROM distinct_jumps
    GROUP BY ALL
) j
JOIN timed_samples USING (activity_id, athlete_id)
WHERE sample_time BETWEEN event_time - INTERVAL 2 SECOND AND event_time + INTERVAL 1 SECOND
GROUP BY ALL
