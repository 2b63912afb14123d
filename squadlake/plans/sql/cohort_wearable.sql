SELECT w.*, r.strength_id
FROM wearable_rows w
JOIN account_links l USING (user_id)
JOIN roster r ON r.strength_id = try_cast(l.state_label AS BIGINT)
WHERE regexp_full_match(l.state_label, ' *[0-9]+ *') AND regexp_matches(user_id, '[^\s\pZ]')
