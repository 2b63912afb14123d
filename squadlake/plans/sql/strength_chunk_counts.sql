WITH chunks AS (
    SELECT (row_number() OVER (ORDER BY chunk_start))::INT AS chunk_no, chunk_start,
           least(chunk_start + INTERVAL 28 DAY, TIMESTAMP '2024-01-27') AS chunk_end
    FROM range(TIMESTAMP '2023-10-30', TIMESTAMP '2024-01-27', INTERVAL 28 DAY)
        AS starts(chunk_start)
)
SELECT chunks.*, count(set_reference) AS n_rows, count(DISTINCT set_reference) AS n_sets
FROM chunks LEFT JOIN typed_sets ON recorded_at >= chunk_start AND recorded_at < chunk_end
GROUP BY ALL
