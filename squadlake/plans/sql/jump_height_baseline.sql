SELECT
    h.internal_key, h.day, h.n_jumps, h.jump_height,
    CASE WHEN count(b.day) >= 3 THEN avg(b.jump_height) END AS baseline,
    h.jump_height / baseline AS height_ratio,
    h.sleep_hours, h.soreness, h.previous_load
FROM heights_in_context h
LEFT JOIN heights_in_context b
    ON b.internal_key = h.internal_key AND b.day BETWEEN h.day - 28 AND h.day - 1
GROUP BY h.internal_key, h.day, h.n_jumps, h.jump_height, h.sleep_hours, h.soreness, h.previous_load
