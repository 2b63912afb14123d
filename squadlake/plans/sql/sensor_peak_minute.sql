WITH minutes AS (
    SELECT activity_id, athlete_id, sum(v / 10) OVER (
        PARTITION BY activity_id, athlete_id ORDER BY tick RANGE 5999 PRECEDING
    ) AS distance
    FROM instants
    WHERE v IS NOT NULL
),
peaks AS (
    SELECT activity_id, athlete_id, max(distance) AS peak_distance,
           max(max(distance)) OVER (PARTITION BY athlete_id) AS athlete_best
    FROM minutes
    GROUP BY activity_id, athlete_id
)
SELECT *, CASE WHEN athlete_best > 0 THEN peak_distance / athlete_best END AS share_of_best
FROM peaks
