WITH examples AS (
    SELECT s.internal_key, s.day, s.day < DATE '2024-01-15' AS is_training, sleep_hours,
           coalesce(l.player_load, 0) AS previous_load, recovery_score
    FROM daily_sleep s
    JOIN daily_recovery USING (internal_key, day)
    LEFT JOIN daily_load l ON l.internal_key = s.internal_key AND l.day = s.day - 1
    WHERE recovery_score IS NOT NULL
),
moments AS (
    SELECT
        avg(sleep_hours) AS mean_s, avg(previous_load) AS mean_l, avg(recovery_score) AS mean_r,
        var_pop(sleep_hours) AS ss, var_pop(previous_load) AS ll,
        covar_pop(sleep_hours, previous_load) AS sl,
        covar_pop(sleep_hours, recovery_score) AS sr,
        covar_pop(previous_load, recovery_score) AS lr,
        CASE WHEN ss * ll - sl * sl > 1e-10 * ss * ll THEN ss * ll - sl * sl END AS determinant
    FROM examples
    WHERE is_training
)
SELECT
    examples.*,
    mean_r + (sleep_hours - mean_s) * (sr * ll - lr * sl) / determinant
           + (previous_load - mean_l) * (lr * ss - sr * sl) / determinant AS expected_score
FROM examples, moments
