SELECT p.ingest_id, r.strength_id, p.* EXCLUDE (ingest_id)
FROM profile_rows p
JOIN roster r ON lower(trim(p.profile_id, ' ')) = lower(trim(r.profile_id, ' '))
WHERE regexp_matches(p.profile_id, '[^\s\pZ]')
