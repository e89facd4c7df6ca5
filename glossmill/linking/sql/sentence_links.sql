-- The links that lie wholly within each current sentence.
-- uses: entity_links, current_sentences
SELECT sent_id, s.doc_name, char_begin, title
FROM current_sentences s JOIN entity_links m
    ON m.doc_name = s.doc_name AND sent_begin <= char_begin AND char_end <= sent_end
