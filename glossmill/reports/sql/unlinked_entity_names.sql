-- uses: name_spans, document_texts, entity_links
WITH judged AS (
    SELECT s.*, NOT EXISTS (
        SELECT 1 FROM entity_links m
        WHERE m.doc_name = s.doc_name AND m.char_begin < s.char_end AND m.char_end > s.char_begin
    ) AS is_unlinked
    FROM name_spans s
    JOIN (SELECT doc_name, length(doc_text) AS n FROM document_texts) USING (doc_name)
    WHERE s.char_end <= n
)
SELECT entity_name, entity_type, count(*) AS n_spans, count(*) FILTER (is_unlinked) AS n_unlinked,
    count(DISTINCT doc_name) FILTER (is_unlinked) AS n_documents
FROM judged GROUP BY ALL HAVING n_unlinked > 0
