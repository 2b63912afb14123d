SELECT DISTINCT ON (roster_key)
    coalesce(
        athlete_id,
        nullif(trim(texts['participating_athlete.id'], ' '), ''),
        nullif(nullif(trim(texts['participating_athlete_id'], ' '), ''), '0'),
        nullif(trim(texts['source_activity_id'], ' '), ''),
        CASE WHEN coalesce(team_name, athlete_jersey, position_name) IS NOT NULL
            THEN concat(team_name, chr(1), athlete_jersey, chr(1), position_name) END,
        activity_id
    ) AS roster_key,
    athlete_id, athlete_key, team_name, position_name, athlete_jersey, synced_at AS last_synced_at
FROM (
    SELECT *, texts['team_name'] AS team_name, texts['position_name'] AS position_name,
           texts['athlete_jersey'] AS athlete_jersey
    FROM rostered_stats
    WHERE by_id OR by_payload OR by_jersey
)
ORDER BY synced_at DESC, activity_id DESC, ingest_id DESC
