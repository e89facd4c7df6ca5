-- uses: entity_links, token_table
SELECT m.doc_name, m.char_begin AS mention_begin, sent_id, tok_idx, title, word,
    t.char_begin >= m.char_begin AND t.char_end <= m.char_end AS inside
FROM entity_links m JOIN token_table t
    ON t.doc_name = m.doc_name AND m.char_begin < t.char_end AND t.char_begin < m.char_end
