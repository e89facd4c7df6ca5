-- uses: current_sentences
SELECT sent_id, generate_subscripts(words, 1)::INT AS tok_idx, doc_name, unnest(words) AS word,
    sent_begin + unnest(begins) AS char_begin, sent_begin + unnest(ends) AS char_end
FROM current_sentences
