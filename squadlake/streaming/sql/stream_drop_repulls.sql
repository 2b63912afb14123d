SELECT DISTINCT resource, user_id, record_id, payload, texts['score_state'] AS score_state
FROM typed_wearable
