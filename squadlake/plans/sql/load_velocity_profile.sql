WITH fitted AS (
    SELECT strength_id, exercise, count(*) AS n_sets,
           regr_intercept(mean_velocity, bar_weight) AS intercept,
           regr_slope(mean_velocity, bar_weight) AS gradient,
           regr_r2(mean_velocity, bar_weight) AS r_squared
    FROM weighted_sets
    WHERE mean_velocity > 0 AND isfinite(mean_velocity)
    GROUP BY strength_id, exercise
    HAVING n_sets >= 5 AND count(DISTINCT bar_weight) >= 3 AND count(DISTINCT mean_velocity) >= 2
)
SELECT strength_id, exercise, n_sets, intercept,
       CASE WHEN abs(gradient) < 1e-9 THEN 0 ELSE gradient END AS slope, r_squared,
       CASE WHEN slope < 0 THEN (0.3 - intercept) / slope END AS estimated_max
FROM fitted
