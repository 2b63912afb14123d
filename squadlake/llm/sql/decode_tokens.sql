-- The bytes of each text's tokens, in order. Ids outside the vocabulary show in the count.
SELECT text, unhex(string_agg(hex, '' ORDER BY pos)) AS bytes, count(*) AS known
FROM text_tokens JOIN vocabulary USING (token)
GROUP BY text
