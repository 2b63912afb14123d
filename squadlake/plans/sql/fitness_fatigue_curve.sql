WITH RECURSIVE curve AS (
    SELECT internal_key, day, player_load, player_load / 42 AS fitness, player_load / 7 AS fatigue
    FROM calendar_load
    WHERE day = first_day
    UNION ALL
    SELECT d.internal_key, d.day, d.player_load, fitness * 41 / 42 + d.player_load / 42,
           fatigue * 6 / 7 + d.player_load / 7
    FROM curve JOIN calendar_load d ON d.internal_key = curve.internal_key AND d.day = curve.day + 1
)
SELECT *, CASE WHEN fitness > 0 THEN fatigue / fitness END AS strain_ratio FROM curve
