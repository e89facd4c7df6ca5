-- uses: token_table, token_entity_tags
SELECT sent_id, min(tok_idx) AS first_tok, max(tok_idx) AS last_tok, ner AS entity_type,
    string_agg(word, ' ' ORDER BY tok_idx) AS entity_name, doc_name,
    arg_min(char_begin, tok_idx) AS char_begin, arg_max(char_end, tok_idx) AS char_end
FROM (
    SELECT *, tok_idx - row_number() OVER (PARTITION BY sent_id, ner ORDER BY tok_idx) AS run
    FROM token_table JOIN token_entity_tags USING (sent_id, tok_idx, word)
    WHERE ner <> 'O')
GROUP BY sent_id, doc_name, ner, run
