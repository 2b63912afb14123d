-- How the athlete-day mart after a roster change differs from the one before, per athlete.
SELECT internal_key,
       count(*) FILTER (WHERE was.day IS NULL) AS days_added,
       count(*) FILTER (WHERE now.day IS NULL) AS days_removed,
       count(*) FILTER (WHERE was.n_sessions <> now.n_sessions OR was.jumps <> now.jumps
                           OR was.n_sets <> now.n_sets OR was.n_sleeps <> now.n_sleeps) AS days_changed,
       coalesce(sum(now.n_sessions), 0)::BIGINT AS n_sessions,
       coalesce(sum(now.jumps), 0)::BIGINT AS jumps,
       coalesce(sum(now.n_sets), 0)::BIGINT AS n_sets,
       coalesce(sum(now.n_sleeps), 0)::BIGINT AS n_sleeps,
       sum(was.player_load) AS load_before,
       sum(now.player_load) AS load_after
FROM mart_before AS was FULL JOIN mart_after AS now USING (internal_key, day)
GROUP BY internal_key
