-- Each session's load index from run to run, over the stored run and activity tables.
WITH versions AS (
    SELECT run_id, activity_id, child.sum_player_load, jump_count, load_index_local,
           row_number() OVER in_turn AS version,
           lag(load_index_local) OVER in_turn AS previous_index,
           lead(run_id) OVER in_turn IS NULL AS is_latest
    FROM load_index_activity AS child JOIN load_index_run AS run USING (run_id)
    WINDOW in_turn AS (PARTITION BY activity_id ORDER BY end_date, run.pull_id, upload, run_id)
)
SELECT run_id, pull_id, start_date, end_date, load_index, coalesce(activity_id, '') AS activity_id,
       versions.* EXCLUDE (run_id, activity_id)
FROM load_index_run LEFT JOIN versions USING (run_id)
