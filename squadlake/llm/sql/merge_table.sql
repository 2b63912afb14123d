-- Every way to write a token as two tokens. The id of the whole is also the rank of the merge.
SELECT head.token AS before, tail.token, whole.token AS merged,
       (seam // 2)::INT AS left_size, (strlen(tail.hex) // 2)::INT AS right_size
FROM (SELECT token, hex, unnest(range(2, strlen(hex), 2)) AS seam FROM vocabulary) AS whole
JOIN vocabulary AS head ON head.hex = left(whole.hex, seam)
JOIN vocabulary AS tail ON tail.hex = substr(whole.hex, seam + 1)
