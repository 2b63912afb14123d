-- Byte-pair encoding of many words at once. A row is a token at a byte position, beside the token
-- before it. Each step contracts every word's leftmost pair of least rank: the row at the seam goes,
-- and its two neighbours learn the new token. A word without a pair to contract has settled.
WITH RECURSIVE state(word, pos, before, token, settled) AS (
    SELECT word, pos, before, token, false FROM word_bytes
    UNION ALL
    SELECT state.word, pos,
           if(pos = stop, merged, before),
           if(pos = start, merged, token),
           best.word IS NULL
    FROM state LEFT JOIN (
        -- With the rank above the position, the least number is the leftmost pair of least rank.
        SELECT word, min(merged) AS merged,
               (min((merged::BIGINT << 32) + pos - left_size) & 4294967295)::INT AS start,
               (min((merged::BIGINT << 32) + pos) & 4294967295)::INT AS seam,
               (min((merged::BIGINT << 32) + pos + right_size) & 4294967295)::INT AS stop
        FROM state JOIN merges USING (before, token)
        GROUP BY word
    ) AS best ON state.word = best.word
    WHERE NOT settled AND pos IS DISTINCT FROM seam
)
SELECT word, token FROM state WHERE settled ORDER BY pos
