SELECT
    d.internal_key, d.day, d.player_load,
    CASE WHEN d.day - 6 >= d.first_day THEN sum(w.player_load) FILTER (w.day >= d.day - 6) / 7 END
        AS acute_load,
    CASE WHEN d.day - 27 >= d.first_day THEN sum(w.player_load) / 28 END AS chronic_load,
    acute_load / nullif(chronic_load, 0) AS load_ratio
FROM calendar_load d
JOIN calendar_load w ON w.internal_key = d.internal_key AND w.day BETWEEN d.day - 27 AND d.day
GROUP BY d.internal_key, d.day, d.player_load, d.first_day
