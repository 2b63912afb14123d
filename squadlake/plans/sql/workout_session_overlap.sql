SELECT DISTINCT ON (w.user_id, w.record_id)
    w.user_id, w.record_id AS workout_id, w.internal_key, w.numbers['score.strain'] AS strain,
    s.activity_id, s.total_player_load,
    CASE WHEN s.ingest_id IS NOT NULL THEN
        (epoch_us(least(s.end_at, w.end_at)) - epoch_us(greatest(s.start_at, w.start_at))) / 1e6
    END AS overlap_s
FROM current_wearable w
LEFT JOIN current_stats s
    ON s.internal_key = w.internal_key AND s.start_at < s.end_at
    AND s.start_at < w.end_at AND w.start_at < s.end_at
WHERE w.resource = 'workout' AND w.internal_key IS NOT NULL AND w.start_at < w.end_at
ORDER BY overlap_s DESC, s.ingest_id DESC
