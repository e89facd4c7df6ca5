-- uses: token_table, token_lemmas
SELECT sent_id, tok_idx, doc_name, word,
    coalesce(string_agg(word, ' ') OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), '')
        AS left_context,
    coalesce(string_agg(word, ' ') OVER (w ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING), '')
        AS right_context
FROM token_table JOIN token_lemmas USING (sent_id, tok_idx, word)
WINDOW w AS (PARTITION BY doc_name ORDER BY sent_id, tok_idx) QUALIFY lemma = 'say'
