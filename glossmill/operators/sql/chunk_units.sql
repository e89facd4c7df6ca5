-- The phrases of the tagged sentences, and each token outside them as a unit of its own.
-- uses: current_chunk_inputs as tagged_sentences, chunked_lists
WITH tokens AS (
    SELECT sent_id, generate_subscripts(words, 1)::INT AS i, unnest(words) AS word,
        unnest(pos) AS tag, unnest(chunks) AS chunk, unnest(offsets) AS item
    FROM tagged_sentences JOIN chunked_lists USING (pos)
), numbered AS (
    SELECT *, count(*) FILTER (chunk NOT LIKE 'I-%') OVER (PARTITION BY sent_id ORDER BY i) AS unit
    FROM tokens
)
SELECT sent_id, min(i) AS first_tok, max(i) AS last_tok, nullif(min(chunk[3:]), '') AS phrase_type,
    list(word ORDER BY i) AS words, list(tag ORDER BY i) AS tags,
    split_part(arg_min(item, i), ':', 1)::INT AS rel_begin
FROM numbered GROUP BY sent_id, unit
