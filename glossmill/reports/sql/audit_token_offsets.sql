-- uses: current_sentences
SELECT sent_id, tok_idx, word, rel_begin, rel_end,
    CASE WHEN rel_end BETWEEN rel_begin AND length(sent_text)
        THEN substr(sent_text, rel_begin + 1, rel_end - rel_begin) END AS found_text,
    if(found_text IS NULL, 'out_of_range', 'mismatch') AS problem
FROM (
    SELECT sent_id, sent_text, generate_subscripts(words, 1)::INT AS tok_idx, unnest(words) AS word,
        unnest(begins) AS rel_begin, unnest(ends) AS rel_end
    FROM current_sentences)
WHERE found_text IS DISTINCT FROM word
