SELECT activity_id, athlete_id,
       time_bucket(INTERVAL 60 SECOND, sample_time, origin) AS window_start,
       count(*) AS n_samples, avg(v) AS mean_v, max(v) AS max_v, max(hr) FILTER (hr > 0) AS max_hr
FROM timed_samples,
unnest([TIMESTAMP '1970-01-01 00:00:00', TIMESTAMP '1970-01-01 00:00:30']) AS origins(origin)
GROUP BY ALL
