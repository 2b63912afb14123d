SELECT *, count(*) OVER holders AS n_holders,
       internal_key = min(internal_key) OVER holders AS is_owner
FROM held_ids
WINDOW holders AS (PARTITION BY source, external_id)
