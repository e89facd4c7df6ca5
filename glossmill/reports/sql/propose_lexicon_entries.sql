-- uses: current_chunk_inputs
WITH taken AS (
    SELECT sent_id, lower(token) AS word, tag, count(*) OVER (PARTITION BY lower(token), tag) AS n
    FROM (SELECT sent_id, unnest(words) AS token, unnest(pos) AS tag FROM current_chunk_inputs)
    WHERE regexp_matches(token, '\p{L}') AND tag NOT LIKE 'NNP%' AND tag <> 'null'
)
SELECT word, first(tag ORDER BY n DESC, tag) AS pos, count(*) AS n_tokens,
    count(DISTINCT sent_id) AS n_sentences, max(n) / count(*) AS pos_share
FROM taken ANTI JOIN lexicon USING (word) GROUP BY word
