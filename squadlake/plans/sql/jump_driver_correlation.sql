SELECT
    internal_key,
    driver,
    count(*) AS n_days,
    CASE
        WHEN max(x) - min(x) < 1e-9 OR max(jump_height) - min(jump_height) < 1e-9 THEN NULL
        WHEN abs(corr(x, jump_height)) < 1e-9 THEN 0
        ELSE corr(x, jump_height)
    END AS correlation
FROM (UNPIVOT heights_in_context ON sleep_hours, soreness, previous_load INTO NAME driver VALUE x)
GROUP BY internal_key, driver
HAVING n_days >= 5
