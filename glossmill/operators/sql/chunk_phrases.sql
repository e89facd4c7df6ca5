-- uses: chunk_units
SELECT sent_id, first_tok, last_tok, phrase_type, array_to_string(words, ' ') AS phrase, rel_begin
FROM chunk_units WHERE phrase_type IS NOT NULL
