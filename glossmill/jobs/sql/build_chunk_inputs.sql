-- uses: current_sentences, tag_fields
SELECT sent_id, array_to_string(words, ' ') AS tokens,
    array_to_string(offsets, ' ') AS token_offsets, pos AS pos_tags
FROM current_sentences JOIN tag_fields USING (words) WHERE len(words) > 0
