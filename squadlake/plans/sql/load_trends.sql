WITH periods AS (
    SELECT internal_key, grain, unit, date_trunc(unit, day)::DATE AS period_start,
           count(*) AS active_days, coalesce(sum(player_load), 0) AS player_load,
           coalesce(sum(jumps), 0)::BIGINT AS jumps
    FROM daily_load FULL JOIN daily_jumps USING (internal_key, day),
    (VALUES ('week', 'week'), ('month', 'month'), ('season', 'year')) AS grains(grain, unit)
    GROUP BY ALL
)
SELECT p.* EXCLUDE (unit), p.player_load / nullif(p.jumps, 0) AS load_index,
       earlier.player_load AS previous_load,
       p.player_load / nullif(earlier.player_load, 0) AS load_ratio
FROM periods p
LEFT JOIN periods earlier
    ON earlier.internal_key = p.internal_key AND earlier.grain = p.grain
    AND earlier.period_start = p.period_start - ('1 ' || p.unit)::INTERVAL
