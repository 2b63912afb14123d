SELECT activity_id, athlete_id,
       time_bucket(INTERVAL 10 SECOND, sample_time, TIMESTAMP '1970-01-01') AS bucket_start,
       count(*) AS n_samples, avg(v) AS mean_v, max(v) AS max_v,
       avg(hr) FILTER (hr > 0) AS mean_hr, max(hr) FILTER (hr > 0) AS max_hr
FROM timed_samples
GROUP BY ALL
