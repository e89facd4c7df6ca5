-- uses: current_sentences, tagged_lists
SELECT sent_id, generate_subscripts(words, 1)::INT AS tok_idx, unnest(words) AS word,
    unnest(pos) AS pos, unnest(lemma) AS lemma
FROM current_sentences JOIN tagged_lists USING (words)
