-- uses: current_sentences, tagged_lists
SELECT sent_id, generate_subscripts(words, 1)::INT AS tok_idx, unnest(words) AS word,
    unnest(ner) AS ner
FROM current_sentences JOIN tagged_lists USING (words)
